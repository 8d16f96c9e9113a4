"""Loading tables parents first, with every rule of the declared schema and the sale guard.

Rows load in ascending key order; a row repeated whole counts once. A row is accepted when
it breaks no row rule, its key and unique values match no accepted row of its table, every
reference names an accepted parent row, and (sale lines) its vehicle was neither sold nor
retired and no earlier accepted line holds it.

"Matches no accepted row" makes acceptance depend on earlier rows. Per table this is solved
as a fixpoint: start from the rows that pass the row rules and references, keep for each
key value the first accepted row, reject the later ones, and repeat until nothing changes.
Each row's outcome depends only on earlier rows, so this is exactly the one-at-a-time
result; conflicts are rare, so it settles in a couple of rounds. The first-per-key step is an
aggregation (partial aggregation folds hot values). Only rows that share a key or unique value with
another take part in the rounds, with their order, keys and broken rules; an accepted table is its
source without the rejected rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm
from motorledger.operators import integrity as I
from motorledger.schema import STORED_TABLES, TABLES
from motorledger.sources.tables import keep

ROW_RULE_ORDER = [I.NOT_NULL, I.LENGTH, I.DNI, I.YEAR, I.VIN, I.PLATE, I.STATUS, I.AMOUNT, I.QUANTITY]
NULL_KEY = "\u0000"  # stands for NULL so that NULL unique values compare equal


SOLD = "vendido"


@dataclass
class LoadedTable:
    name: str
    accepted: DataFrame  # accepted rows, declared columns
    keys: DataFrame  # the accepted rows' keys, in a column named like the key
    rejected: DataFrame  # tabla, id_fila, regla: first broken rule of each rejected row
    counts: DataFrame  # tabla, aceptadas, rechazadas


def first_broken_row_rule(name: str, as_of: dt.datetime) -> Column:
    conds = [
        F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
        for rule, _col, cond in I.row_rules(name, ROW_RULE_ORDER, as_of)
    ]
    return F.coalesce(*conds) if conds else F.lit(None).cast("string")


def _keys(name: str) -> list[tuple[str, Column]]:
    spec = TABLES[name]
    keys = [(I.PRIMARY_KEY, F.col(spec.key).cast("string"))]
    keys += [(I.UNIQUE, F.coalesce(norm(c), F.lit(NULL_KEY))) for c in spec.unique]
    if name == "detalle_venta":
        keys.append((SOLD, F.col("id_vehiculo").cast("string")))
    return keys


def load_table(
    df: DataFrame, name: str, parents: dict[str, DataFrame], as_of: dt.datetime, vehicles: DataFrame | None = None,
) -> LoadedTable:
    """Accept or reject every row of a table. `parents` has the accepted keys of earlier tables;
    `vehicles` the accepted vehicles with the status that sale lines find."""
    spec = TABLES[name]
    order = F.struct(F.col(spec.key).alias("k"), F.xxhash64(*spec.names).alias("h")).alias("_ord")
    keys = _keys(name)
    key_columns = [f"_key{i}" for i in range(len(keys))]
    # References must name accepted parent rows; NULL passes (the required-column rule reports it).
    orphan, sold = F.lit(False), F.lit(False)
    for column, allowed in spec.literal_refs:
        orphan = orphan | (F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    named = list(dict.fromkeys([fk.column for fk in spec.foreign_keys] + (["id_vehiculo"] if vehicles is not None else [])))
    # Row rules are judged first, so that only the order, keys and references of a row travel.
    checked = df.select(
        order, first_broken_row_rule(name, as_of).alias("_rule"), F.coalesce(orphan, F.lit(False)).alias("_orphan"), *named,
        *[k.alias(c) for c, (_, k) in zip(key_columns, keys, strict=True)]).distinct()
    orphan = F.col("_orphan")
    for i, fk in enumerate(spec.foreign_keys):
        found = parents[fk.parent].select(F.col(fk.parent_key).alias(fk.column), F.lit(True).alias(f"_fk{i}"))
        checked = checked.join(found, fk.column, "left")
        orphan = orphan | (F.col(fk.column).isNotNull() & F.col(f"_fk{i}").isNull())
    if vehicles is not None:
        gone = vehicles.where(norm("estado").isin("vendido", "baja")).select("id_vehiculo", F.lit(True).alias("_gone"))
        checked, sold = checked.join(gone, "id_vehiculo", "left"), F.col("_gone").isNotNull()
    marked = keep(checked.select("_ord", "_rule", orphan.alias("_orphan"), sold.alias("_sold"), *key_columns))
    passes = "_rule IS NULL AND NOT _orphan AND NOT _sold"

    # Only rows that share a key or unique value with another can stand in each other's way.
    contested, rival = marked, F.lit(False)
    for c in key_columns:
        shared = keep(marked.groupBy(c).agg(F.count("*").alias("n")).where("n > 1").select(c, F.lit(True).alias(f"{c}_shared")))
        contested = contested.join(shared, c, "left")
        rival = rival | F.col(f"{c}_shared").isNotNull()
    contested = contested.select(*marked.columns, rival.alias("_rival"))
    rivals = keep(contested.where("_rival").drop("_rival"))
    base = rivals.where(passes)

    def blocked_by(accepted: DataFrame) -> DataFrame:
        """Rows of `base` whose key or unique value an earlier accepted row already holds."""
        parts = []
        for c in key_columns:
            first = accepted.groupBy(c).agg(F.min("_ord").alias("_first"))
            parts.append(base.join(first, c).where(F.col("_first") < F.col("_ord")).select("_ord"))
        return reduce(DataFrame.union, parts).distinct()

    accepted = base
    blocked = keep(blocked_by(base))
    # Usually nothing conflicts and the rows passing the rules are the answer at once.
    while not blocked.isEmpty():
        accepted = keep(base.join(blocked, "_ord", "left_anti"))
        again = keep(blocked_by(accepted))
        settled = again.exceptAll(blocked).unionByName(blocked.exceptAll(again)).isEmpty()
        blocked = again
        if settled:
            break

    # The first broken rule, judged against the accepted rows before each rejected one.
    refused = rivals.join(accepted.select("_ord"), "_ord", "left_anti")
    taken: dict[str, Column] = {}
    for i, (rule, _) in enumerate(keys):
        first = accepted.groupBy(f"_key{i}").agg(F.min("_ord").alias(f"_first{i}"))
        refused = refused.join(first, f"_key{i}", "left")
        taken[rule] = taken.get(rule, F.lit(False)) | F.coalesce(F.col(f"_first{i}") < F.col("_ord"), F.lit(False))
    reason = F.coalesce(
        F.when(F.col("_sold") | taken.get(SOLD, F.lit(False)), SOLD), "_rule", F.when(taken[I.PRIMARY_KEY], I.PRIMARY_KEY),
        F.when(taken.get(I.UNIQUE, F.lit(False)), I.UNIQUE), F.lit(I.FOREIGN_KEY))
    alone = contested.where(f"NOT _rival AND NOT ({passes})").select(
        "_ord", F.coalesce(F.when(F.col("_sold"), SOLD), "_rule", F.lit(I.FOREIGN_KEY)).alias("regla"))
    refused = keep(refused.select("_ord", reason.alias("regla")).unionByName(alone))
    n, bad = marked.count(), refused.count()
    counts = df.sparkSession.createDataFrame([(name, n - bad, bad)], "tabla string, aceptadas bigint, rechazadas bigint")
    accepted_keys = marked.where(passes).join(blocked, "_ord", "left_anti").select(F.col("_ord.k").alias(spec.key))
    if any(fk.parent == name for child in TABLES.values() for fk in child.foreign_keys):
        accepted_keys = keep(accepted_keys)
    # Dealt by order, so that dropping repeated rows needs no second shuffle.
    rows = df.select(order, *spec.names).join(refused, "_ord", "left_anti").distinct().select(*spec.names)
    return LoadedTable(
        name, rows, accepted_keys, refused.select(F.lit(name).alias("tabla"), F.col("_ord.k").alias("id_fila"), "regla"), counts)


def load_tables(tables: dict[str, DataFrame], as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> dict[str, LoadedTable]:
    """Judge the rows of the ten stored tables, parents first."""
    loaded: dict[str, LoadedTable] = {}
    for name in STORED_TABLES:
        vehicles = loaded["vehiculo"].accepted if name == "detalle_venta" else None
        loaded[name] = load_table(tables[name], name, {n: lt.keys for n, lt in loaded.items()}, as_of, vehicles)
    return loaded


def quarantine(loaded: dict[str, LoadedTable]) -> DataFrame:
    return reduce(DataFrame.unionByName, [lt.rejected for lt in loaded.values()])


def seed_load(tables: dict[str, DataFrame], as_of: dt.datetime = dt.datetime(2026, 1, 1)):
    """Load the ten stored tables parents first. Returns (loaded tables by name, counts,
    quarantine), with sold vehicles and refreshed totals applied to the loaded tables."""
    loaded = load_tables(tables, as_of)
    accepted = {name: lt.accepted for name, lt in loaded.items()}
    for name in ("detalle_venta", "reparacion_repuesto"):  # read for their effects and as tables
        accepted[name] = keep(accepted[name])
    sold = accepted["detalle_venta"].select("id_vehiculo").distinct().withColumn("_sold", F.lit(True))
    v = accepted["vehiculo"]
    accepted["vehiculo"] = v.join(sold, "id_vehiculo", "left").select(
        *[F.when(F.col("_sold"), F.lit("vendido")).otherwise(F.col("estado")).alias("estado") if c == "estado" else F.col(c)
          for c in v.columns])
    for header, lines_name, key in (("venta", "detalle_venta", "id_venta"), ("reparacion", "reparacion_repuesto", "id_reparacion")):
        h = accepted[header]
        ttype = h.schema["total"].dataType
        sums = accepted[lines_name].groupBy(key).agg(
            F.sum(F.col("cantidad").cast("decimal(10,0)") * F.col("precio_unit")).alias("_s"))
        accepted[header] = h.join(sums, key, "left").select(
            *[F.coalesce(F.col("_s"), F.col("total")).cast(ttype).alias("total") if c == "total" else F.col(c) for c in h.columns])
    counts = reduce(DataFrame.unionByName, [lt.counts for lt in loaded.values()])
    return accepted, counts, quarantine(loaded)
