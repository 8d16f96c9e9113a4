"""Sale-line and repair-line change statements, applied in order with their side effects.

A statement is one batch (lote) of one operation: alta inserts lines, modificacion sets the
given columns of named lines, baja removes named lines. Statements run in order of lote, then
alta, modificacion, baja, each all or nothing. For sales, a new line may not take a vehicle
that is sold or retired at that moment, new lines mark their vehicles sold and removed lines
release them. After the feed, every parent that gained, lost or changed a line is re-summed.

Whether a statement is accepted depends on earlier ones (vehicle states, the current values
of the lines it names, the ids earlier inserts took), so the feed is solved as a fixpoint:
guess the accepted statements, derive with set operations every line's life and values and
every vehicle's state at each statement, recompute acceptance, and repeat until nothing
changes. Each outcome depends only on earlier statements, so the rounds converge to exactly
the sequential result. As a round reads the whole feed, the first guess is made with care: the
few statements whose outcome hangs on others are settled among themselves (`foreseen_refusals`),
so that one round is mostly enough to confirm it. "Value at statement s" lookups are ordered windows per line or vehicle
(the last event before s, see `motorledger.operators.asof`), never pairwise joins, and a line
or vehicle named by a large share of the feed is spread over lote buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm
from motorledger.operators.asof import last_before
from motorledger.operators.ids import consecutive_ids
from motorledger.schema import SUBTOTAL
from motorledger.sources.tables import RoundCache, dealt, pin

OP_RANK = {"alta": 0, "modificacion": 1, "baja": 2}
VALUE_COLUMNS = ["parent", "item", "qty", "price"]
# Why a statement is refused; the first one that holds for any of its lines is reported.
REASONS = ("vehiculo", "repetida", "valor", "referencia")
SOLD_VEHICLE, TWICE, BAD_VALUE, BAD_REFERENCE = 1, 2, 3, 4
END = 2 ** 62  # a lote after every real one, for "after the whole feed" lookups


@dataclass(frozen=True)
class LineFeedSpec:
    destino: str  # 'venta' or 'reparacion'
    line_change_col: str  # change column naming a line
    parent_col: str  # parent key, in lines and changes
    item_col: str  # vehicle or part, in lines and changes
    min_qty_exact_one: bool  # sale lines: cantidad = 1; repair lines: cantidad > 0
    price_strictly_positive: bool  # sale lines: > 0; repair lines: >= 0
    guard_vehicles: bool  # sales block sold or retired vehicles and change vehicle states


SALES = LineFeedSpec("venta", "id_detalle_venta", "id_venta", "id_vehiculo", True, True, True)
REPAIRS = LineFeedSpec("reparacion", "id_detalle_reparacion", "id_reparacion", "id_repuesto", False, False, False)


def _so(lote: Column, rank: Column) -> Column:
    return F.struct(lote.alias("lote"), rank.alias("op"))


def _valid(spec: LineFeedSpec, qty: Column, price: Column) -> Column:
    q = (qty == 1) if spec.min_qty_exact_one else (qty > 0)
    p = (price > 0) if spec.price_strictly_positive else (price >= 0)
    return F.coalesce(q & p, F.lit(False))


def _exists(df: DataFrame, col: str, ids: DataFrame, name: str) -> DataFrame:
    hit = ids.withColumnRenamed(ids.columns[0], col).withColumn(name, F.lit(True))
    return df.join(hit, col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def foreseen_refusals(
    spec: LineFeedSpec, alta: DataFrame, alta_faults: DataFrame, mods: DataFrame, bajas: DataFrame, stored: DataFrame,
    parent_ids: DataFrame, item_ids: DataFrame, initial_states: DataFrame | None,
) -> DataFrame:
    """The statements (so) that will be refused; exact unless a change names a line that the feed inserts.

    Without such changes a stored line lives until the first baja that names it, and an accepted
    modificacion leaves a valid line. Then only two outcomes hang on other statements: that of a
    modificacion which leaves a bad stored value in place, and that of an alta whose vehicle other
    statements sell or release. Only these are judged in rounds."""
    cache = RoundCache()
    bad = {"parent": ~F.col("_p_ok"), "item": ~F.col("_i_ok"), "qty": ~_valid(spec, F.col("qty"), F.lit(1)), "price": ~_valid(spec, F.lit(1), F.col("price"))}

    def looked_up(df: DataFrame) -> DataFrame:
        return _exists(_exists(df, "parent", parent_ids, "_p_ok"), "item", item_ids, "_i_ok")

    def any_of(tests) -> Column:
        return F.greatest(F.lit(False), *tests)

    deaths = bajas.groupBy("line").agg(F.min("so").alias("death"))
    lines = cache.hold(looked_up(stored).join(deaths, "line", "left").select(
        "line", "death", F.col("item").alias("stored_item"), *[test.alias("bad_" + c) for c, test in bad.items()]))
    given = looked_up(mods).select("line", "so", *VALUE_COLUMNS, any_of(F.col(c).isNotNull() & test for c, test in bad.items()).alias("faulty"))
    live = cache.hold(given.join(lines, "line").where("death IS NULL OR death > so").select(
        "line", "so", "item", "death", "faulty", any_of(F.col("bad_" + c) for c in bad).alias("doubtful"),
        any_of(F.col(c).isNull() & F.col("bad_" + c) for c in bad).alias("unmended")))
    twice = live.groupBy("so", "line").count().where("count > 1")
    refused = pin(alta_faults.select("so").unionByName(live.where("faulty").select("so")).unionByName(twice.select("so")).distinct())
    sound = live.join(refused, "so", "left_anti")
    doubtful = cache.hold(sound.where("doubtful").select("line", "so", "unmended"))

    contested = None
    if spec.guard_vehicles:
        leaving = cache.hold(lines.where("death IS NOT NULL").select("line", "death", "stored_item"))
        moved = cache.hold(sound.where("death IS NOT NULL AND item IS NOT NULL").select("line", "so", "item"))
        wanted = alta.join(refused, "so", "left_anti").select("item", "so").distinct().join(initial_states, "item").select("item", "so", norm("initial").alias("initial"))
        events = wanted.select("item").unionByName(leaving.select(F.col("stored_item").alias("item"))).unionByName(moved.select("item"))
        shared = events.groupBy("item").agg((F.count("*") > 1).alias("shared"))
        wanted = cache.hold(wanted.join(shared, "item"))
        certain = wanted.where("initial = 'baja' OR (initial = 'vendido' AND NOT shared)").select("so").distinct()
        refused = pin(refused.unionByName(certain))
        contested = cache.hold(wanted.where("shared").join(refused, "so", "left_anti").select("item", "so", (F.col("initial") == "vendido").alias("sold")))

    def judged(out: DataFrame) -> DataFrame:
        """The statements refused if those in `out` are."""
        accepted = doubtful.join(out, "so", "left_anti").groupBy("line").agg(F.min("so").alias("mended"))
        found = doubtful.where("unmended").join(accepted, "line", "left").where("mended IS NULL OR mended >= so").select("so")
        if contested is not None:
            last_item = moved.join(out, "so", "left_anti").groupBy("line").agg(F.max_by("item", "so").alias("item"))
            released = leaving.join(last_item, "line", "left").select(F.coalesce("item", "stored_item").alias("item"), F.col("death").alias("so"), F.lit(False).alias("sale"))
            sales = contested.join(out, "so", "left_anti").select("item", "so", F.lit(True).alias("sale"))
            events = sales.unionByName(released).select("item", "so", F.lit(1).alias("_k"), "sale", F.lit(None).cast("boolean").alias("sold"))
            asked = contested.select("item", "so", F.lit(0).alias("_k"), F.lit(None).cast("boolean").alias("sale"), "sold")
            seen = last_before(events.unionByName(asked), "item", ["so", "_k"], "so.lote", ["sale"])
            found = found.unionByName(seen.where("_k = 0 AND coalesce(l_sale, sold)").select("so"))
        return found.distinct()

    out = refused.limit(0)
    if not (doubtful.where("unmended").isEmpty() and (contested is None or contested.isEmpty())):
        while True:
            now = pin(judged(out))
            settled = now.unionByName(out).groupBy("so").count().where("count = 1").isEmpty()
            out = now
            if settled:
                break
    cache.release()
    return refused.unionByName(out).distinct()


@dataclass
class LineFeedResult:
    totals: DataFrame  # every parent: key and final stored total
    lines: DataFrame  # the new line table
    statements: DataFrame  # destino, lote, operacion, aceptada, motivo, lineas
    vehicles: DataFrame | None  # the new vehicle table (sales only)
    totals_of: Callable[[DataFrame], DataFrame]  # `totals`, summed from a stored copy of `lines`
    new_ids: DataFrame | None = None  # ids given to inserted lines (column line)
    line_changes: DataFrame | None = None  # lines inserted or changed, final values
    line_removals: DataFrame | None = None  # id_detalle of lines removed
    total_changes: DataFrame | None = None  # parents whose total was refreshed
    vehicle_changes: DataFrame | None = None  # vehicles whose status the feed touched (sales)
    cache: RoundCache | None = None  # intermediates the DataFrames above read from

    def release(self) -> None:
        """Free the cached intermediates once the results are written."""
        if self.cache is not None:
            self.cache.release()


def apply_line_feed(
    spec: LineFeedSpec,
    changes: DataFrame,
    lines: DataFrame,
    parents: DataFrame,
    items: DataFrame,
    total_type,
    vehiculo: DataFrame | None = None,
    next_line_base: int | None = None,
    repeated_lines: bool = False,
) -> LineFeedResult:
    """Apply the change statements of one destination to its lines, parents and vehicles.

    `lines` holds id_detalle, parent, item, cantidad, precio_unit; `parents` the headers with
    their stored `total`; `items` the vehicles or parts (only their ids are used) and
    `vehiculo` the vehicle table whose states sales change. New lines are numbered after
    `next_line_base` (by default the highest line id). With `repeated_lines`, lines repeated whole
    count once.
    """
    pk, ik = spec.parent_col, spec.item_col
    # Copies are dropped while rows hold only numbers, which Spark can do without sorting them.
    rank = F.element_at(F.create_map(*[x for k, v in OP_RANK.items() for x in (F.lit(k), F.lit(v))]), F.col("operacion"))
    numbers = changes.where(F.col("destino") == spec.destino).select(
        F.col("id_cambio").alias("cid"), "lote", rank.alias("op"), F.col(spec.line_change_col).alias("line"), F.col(pk).alias("parent"),
        F.col(ik).alias("item"), F.col("cantidad").alias("qty"), F.col("precio_unit").alias("price"))
    ch = pin(numbers.dropDuplicates(["cid"]).where("op IS NOT NULL").select(
        "cid", "lote", F.element_at(F.array(*map(F.lit, OP_RANK)), F.col("op") + 1).alias("operacion"), _so(F.col("lote"), F.col("op")).alias("so"),
        "line", *VALUE_COLUMNS))
    base_max = next_line_base if next_line_base is not None else (lines.agg(F.max("id_detalle")).first()[0] or 0)

    # Existing lines the feed names; everything else is untouched until the final sums.
    named_ids = ch.where(F.col("line").isNotNull()).select(F.col("line").alias("id_detalle")).distinct()
    base_lines = lines.select(
        "id_detalle", F.col(pk).alias("parent"), F.col(ik).alias("item"),
        F.col("cantidad").alias("qty"), F.col("precio_unit").alias("price"),
    )
    named = base_lines.join(named_ids, "id_detalle", "left_semi").select(F.col("id_detalle").alias("line"), *VALUE_COLUMNS)
    rel = pin(named.distinct() if repeated_lines else named)

    # Which parents and items exist is looked up once, for those that the feed or its lines name.
    def known(table: DataFrame, key: str, column: str) -> DataFrame:
        named = ch.select(column).unionByName(rel.select(column)).distinct()
        return pin(table.select(F.col(key).alias(column)).join(named, column, "left_semi").distinct())

    parent_ids, item_ids = known(parents, pk, "parent"), known(items, ik, "item")

    def faults(df: DataFrame) -> DataFrame:
        """(so, fault) for every line of `df` with a bad value or reference."""
        seen = _exists(_exists(df, "parent", parent_ids, "_p_ok"), "item", item_ids, "_i_ok")
        fault = F.when(~_valid(spec, F.col("qty"), F.col("price")), BAD_VALUE).when(~(F.col("_p_ok") & F.col("_i_ok")), BAD_REFERENCE)
        return seen.select("so", fault.alias("fault")).where("fault IS NOT NULL")

    alta = pin(ch.where(F.col("operacion") == "alta"))
    alta_faults = pin(faults(alta))
    mods = ch.where((F.col("operacion") == "modificacion") & F.col("line").isNotNull())
    bajas = ch.where((F.col("operacion") == "baja") & F.col("line").isNotNull()).select("so", "line")
    stmts = pin(ch.select("lote", "operacion", "so").distinct())

    initial_states = None
    if spec.guard_vehicles:
        touched_items = alta.select("item").unionByName(rel.select("item")).unionByName(
            mods.select("item")).where(F.col("item").isNotNull()).distinct()
        initial_states = pin(
            vehiculo.select(F.col("id_vehiculo").alias("item"), F.col("estado").alias("initial"))
            .join(touched_items, "item", "left_semi")
        )

    # When no change names a line above the highest id, no statement can reach a line an
    # earlier insert created by its id; new lines then carry a provisional key through the
    # rounds and are numbered once at the end.
    provisional = named_ids.where(F.col("id_detalle") > F.lit(base_max)).isEmpty()

    so_type = ch.schema["so"].dataType
    end_so = F.struct(F.lit(END).cast("bigint").alias("lote"), F.lit(9).alias("op")).cast(so_type)

    def derive(accepted: DataFrame, cache: RoundCache):
        """Everything the accepted statements imply: lines with lives, applied modifications
        and the line values each query sees."""
        acc_alta = alta.join(accepted.where("accepted").select("so"), "so", "left_semi")
        if provisional:
            new = acc_alta.select("cid", "so", "lote", *VALUE_COLUMNS, (-F.col("cid") - 1).alias("line"))
        else:
            new = consecutive_ids(acc_alta.select("cid", "so", "lote", *VALUE_COLUMNS), ["lote", "cid"], "line", start=base_max)
        all_lines = rel.withColumn("born", F.lit(None).cast(so_type)).unionByName(
            new.select("line", *VALUE_COLUMNS, F.col("so").alias("born")))
        deaths = (
            bajas.join(all_lines.select("line", "born"), "line")
            .where(F.col("born").isNull() | (F.col("born") < F.col("so")))
            .groupBy("line").agg(F.min("so").alias("death"))
        )
        all_lines = cache.hold(all_lines.join(deaths, "line", "left"))
        alive = (F.col("born").isNull() | (F.col("born") < F.col("so"))) & (F.col("death").isNull() | (F.col("death") > F.col("so")))
        mod_live = cache.hold(mods.join(all_lines.select("line", "born", "death"), "line").where(alive))
        applied = mod_live.join(accepted.where("accepted").select("so"), "so", "left_semi")

        # Last-value lookups: queries at statement s see events strictly before s.
        events = applied.select("line", "so", F.lit(1).alias("_k"), F.lit(None).cast("bigint").alias("qid"),
                                *[F.col(c).alias("e_" + c) for c in VALUE_COLUMNS])
        q_mod = mod_live.select("line", "so", F.lit(0).alias("_k"), F.col("cid").alias("qid"),
                                *[F.lit(None).cast(ch.schema[c].dataType).alias("e_" + c) for c in VALUE_COLUMNS])
        baja_hits = all_lines.where(F.col("death").isNotNull()).select("line", F.col("death").alias("so"))
        q_baja = baja_hits.select("line", "so", F.lit(0).alias("_k"), F.lit(-1).cast("bigint").alias("qid"),
                                  *[F.lit(None).cast(ch.schema[c].dataType).alias("e_" + c) for c in VALUE_COLUMNS])
        q_end = all_lines.select("line", end_so.alias("so"), F.lit(0).alias("_k"), F.lit(-2).cast("bigint").alias("qid"),
                                 *[F.lit(None).cast(ch.schema[c].dataType).alias("e_" + c) for c in VALUE_COLUMNS])
        timeline = events.unionByName(q_mod).unionByName(q_baja).unionByName(q_end)
        looked = last_before(timeline, "line", ["so", "_k"], "so.lote", ["e_" + c for c in VALUE_COLUMNS])
        looked = looked.where(F.col("_k") == 0)
        current = looked.join(all_lines, "line").select(
            "line", "so", "qid", "born", "death",
            *[F.coalesce(F.col("l_e_" + c), F.col(c)).alias(c) for c in VALUE_COLUMNS],
        )
        current = cache.hold(current)
        return new, all_lines, applied, current, mod_live

    def vehicle_states(accepted, new, current, queries: DataFrame) -> DataFrame:
        """State of each queried vehicle (item, so, qid) just before its statement."""
        sold = new.select("item", "so", F.lit(1).alias("_k"), F.lit(True).alias("is_alta"))
        released = current.where(F.col("qid") == -1).select("item", "so", F.lit(1).alias("_k"), F.lit(False).alias("is_alta"))
        q = queries.select("item", "so", F.lit(0).alias("_k"), "qid")
        ev = sold.unionByName(released).withColumn("qid", F.lit(None).cast("bigint"))
        timeline = ev.unionByName(q.withColumn("is_alta", F.lit(None).cast("boolean"))).withColumn(
            "alta_n", F.col("is_alta").cast("int"))
        seen = last_before(timeline, "item", ["so", "_k"], "so.lote", ["is_alta"], ["alta_n"]).select(
            "item", "so", "_k", "qid", F.col("l_is_alta").alias("last_alta"), F.col("m_alta_n").alias("any_alta"),
        ).where(F.col("_k") == 0)
        st = seen.join(initial_states, "item", "left")
        state = (
            F.when(F.col("last_alta").isNull(), F.col("initial"))
            .when(F.col("last_alta"), F.lit("vendido"))
            .when((F.col("any_alta") == 1) | (norm("initial") == "vendido"), F.lit("disponible"))
            .otherwise(F.col("initial"))
        )
        return st.select("item", "so", "qid", state.alias("estado"), "initial")

    def acceptance(accepted: DataFrame, cache: RoundCache):
        derived = derive(accepted, cache)
        new, all_lines, applied, current, mod_live = derived
        # Modifications: no live line twice, and the result of each must be a valid line.
        twice = mod_live.groupBy("so", "line").count().where("count > 1").select("so", F.lit(TWICE).alias("fault"))
        q = mods.join(current.where(F.col("qid") >= 0).select(F.col("qid").alias("cid"), *[F.col(c).alias("c_" + c) for c in VALUE_COLUMNS]), "cid")
        results = q.select("so", *[F.coalesce(F.col(c), F.col("c_" + c)).alias(c) for c in VALUE_COLUMNS])
        found = alta_faults.unionByName(faults(results)).unionByName(twice)
        if spec.guard_vehicles:
            st = vehicle_states(accepted, new, current, alta.where("item IS NOT NULL").select("item", "so", F.col("cid").alias("qid")))
            found = found.unionByName(st.where(norm("estado").isin("vendido", "baja")).select("so", F.lit(SOLD_VEHICLE).alias("fault")))
        first = found.groupBy("so").agg(F.min("fault").alias("fault"))
        reason = F.when(F.col("fault").isNotNull(), F.element_at(F.array(*map(F.lit, REASONS)), F.col("fault")))
        return stmts.join(first, "so", "left").select("lote", "operacion", "so", F.col("fault").isNull().alias("accepted"), reason.alias("motivo")), derived

    refused = alta_faults.select("so").distinct()
    if next_line_base is None:  # small batches that continue a feed start from the plain guess
        refused = foreseen_refusals(spec, alta, alta_faults, mods, bajas, rel, parent_ids, item_ids, initial_states)
    refused = refused.withColumn("_bad", F.lit(True))
    accepted = pin(stmts.join(refused, "so", "left").select("lote", "operacion", "so", F.col("_bad").isNull().alias("accepted")))
    previous = RoundCache()
    while True:
        cache = RoundCache()
        result, derived = acceptance(accepted, cache)
        nxt = pin(result)
        previous.release()
        previous = cache
        diff = nxt.select("so", F.col("accepted").alias("a")).join(accepted.select("so", F.col("accepted").alias("b")), "so")
        converged = diff.where(F.col("a") != F.col("b")).isEmpty()
        accepted = nxt
        if converged:
            # The round that confirmed the answer derived everything from that same answer.
            break

    new, all_lines, applied, current, _ = derived
    numbered = None
    if provisional:
        numbered = consecutive_ids(new.select("cid", "lote"), ["lote", "cid"], "_id", start=base_max).select(
            (-F.col("cid") - 1).alias("line"), "_id")
    if repeated_lines:  # dealt by id, as the lines are next compared with the changed ones by id
        lines = dealt(lines, "id_detalle").distinct()
    result = _finish(spec, accepted, new, all_lines, applied, current, lines, parents, total_type, vehiculo,
                     vehicle_states if spec.guard_vehicles else None, end_so, numbered)
    result.cache = previous
    return result


def _finish(spec, accepted, new, all_lines, applied, current, lines, parents, total_type, vehiculo, vehicle_states,
            end_so, numbered):
    pk, ik = spec.parent_col, spec.item_col
    final = current.where(F.col("qid") == -2).where(F.col("death").isNull())
    new_ids = new.select("line")
    if numbered is not None:
        final = final.join(numbered, "line", "left").withColumn("line", F.coalesce(F.col("_id"), F.col("line"))).drop("_id")
        new_ids = numbered.select(F.col("_id").alias("line"))
    # Parents touched: new lines, removed lines, and both sides of each applied modification.
    before = current.where(F.col("qid") >= 0).select(F.col("qid").alias("cid"), F.col("parent").alias("p_before"))
    mod_sides = applied.join(before, "cid").select(
        F.explode(F.array("p_before", F.coalesce(F.col("parent"), F.col("p_before")))).alias("parent"))
    touched = (
        new.select("parent")
        .unionByName(current.where(F.col("qid") == -1).select("parent"))
        .unionByName(mod_sides)
        .where(F.col("parent").isNotNull())
        .distinct()
    )
    changed_ids = all_lines.select(F.col("line").alias("id_detalle"))
    kept = lines.join(changed_ids, "id_detalle", "left_anti")
    line_changes = final.select(
        F.col("line").alias("id_detalle"), F.col("parent").alias(pk), F.col("item").alias(ik),
        F.col("qty").alias("cantidad"), F.col("price").alias("precio_unit"),
    )
    line_removals = all_lines.where(F.col("death").isNotNull()).select(F.col("line").alias("id_detalle"))
    new_lines = kept.unionByName(line_changes)
    flagged = touched.select(F.col("parent").alias(pk), F.lit(True).alias("_t"))

    def totals_of(new_lines: DataFrame) -> DataFrame:
        sums = (
            new_lines.join(touched.withColumnRenamed("parent", pk), pk, "left_semi")
            .groupBy(pk)
            .agg(F.sum((F.col("cantidad").cast("decimal(10,0)") * F.col("precio_unit")).cast(SUBTOTAL)).alias("_s"))
        )
        return parents.select(pk, "total").join(flagged, pk, "left").join(sums, pk, "left").select(
            pk,
            F.when(F.col("_t"), F.coalesce(F.col("_s"), F.lit(0))).otherwise(F.col("total")).cast(total_type).alias("total"),
        )

    totals = totals_of(new_lines)
    total_changes = totals.join(flagged.select(pk), pk, "left_semi")
    # Lines that each accepted statement inserted, updated or removed.
    affected = new.select("so", "line").unionByName(applied.select("so", "line")).unionByName(
        all_lines.where("death IS NOT NULL").select(F.col("death").alias("so"), "line")).groupBy("so").agg(F.count("*").alias("lineas"))
    statements = accepted.join(affected, "so", "left").select(
        F.lit(spec.destino).alias("destino"), "lote", "operacion", F.col("accepted").alias("aceptada"), "motivo", F.coalesce("lineas", F.lit(0)).alias("lineas"))
    vehicles = None
    vehicle_changes = None
    if vehicle_states is not None:
        items = new.select("item").unionByName(current.where(F.col("qid") == -1).select("item")).where(
            F.col("item").isNotNull()).distinct()
        q = items.select("item", end_so.alias("so"), F.lit(-3).cast("bigint").alias("qid"))
        st = vehicle_states(accepted, new, current, q).select(F.col("item").alias("id_vehiculo"), F.col("estado").alias("_new"))
        vehicles = vehiculo.join(st, "id_vehiculo", "left").select(
            *[F.coalesce(F.col("_new"), F.col("estado")).alias("estado") if c == "estado" else F.col(c) for c in vehiculo.columns]
        )
        vehicle_changes = vehicles.join(st.select("id_vehiculo"), "id_vehiculo", "left_semi")
    return LineFeedResult(totals=totals, totals_of=totals_of, lines=new_lines, statements=statements, vehicles=vehicles, new_ids=new_ids,
                          line_changes=line_changes, line_removals=line_removals, total_changes=total_changes,
                          vehicle_changes=vehicle_changes)
