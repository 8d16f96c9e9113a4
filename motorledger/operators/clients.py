"""Client maintenance: inserts, contact updates and deletes, by procedure or through the
basic client view, applied as one ordered feed.

Requests take effect one at a time in order of (recibido_en, id_solicitud), and a request's
outcome depends on what earlier ones did: an insert is refused while a client with the same
DNI is alive, ids follow the accepted inserts, and a delete is blocked while the client is
referenced (new clients can be referenced too, by their id). Replaying that order row by row
does not scale, so the feed is solved as a fixpoint of set operations:

1. Guess the accepted inserts and number them after the highest existing id.
2. From the members this gives (existing clients and accepted inserts), derive every death
   with joins: a member dies at the first delete by id or by DNI after its birth that is
   not blocked by a referenced member.
3. Recompute which inserts find no live client with their DNI.

Every outcome depends only on earlier requests, so each round fixes at least the first wrong
guess and the rounds stop at the one answer the sequential order gives; in practice after a
few rounds. Each round works on feed-sized data: the client table is narrowed once to the
clients the feed can touch. Modifications never change membership, so they are resolved
once at the end: each (client, column) takes the value of its last applied request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import DNI_PATTERN, norm, rtrim_key
from motorledger.operators.asof import last_before
from motorledger.operators.ids import consecutive_ids
from motorledger.operators.reports import referenced_client_ids
from motorledger.schema import CLIENT_LIMITS
from motorledger.sources.tables import pin

CLIENT_COLUMNS = ["id_cliente", "dni", "nombre", "apellido", "telefono", "email", "direccion"]
CONTACT_COLUMNS = ["telefono", "email", "direccion"]  # written by the contact-update procedure
VIEW_COLUMNS = ["nombre", "apellido", "email"]  # writable through the view besides dni
EDITABLE = ["nombre", "apellido", *CONTACT_COLUMNS]


def _has(c: str) -> Column:
    return F.coalesce(F.array_contains(F.col("campos"), c), F.lit(False))


def _given(c: str) -> Column:
    """The request's value for a column: the supplied value (maybe NULL), else NULL."""
    return F.when(_has(c), F.col(c))


def _fits(cols: list[str]) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.coalesce(F.char_length(_given(c)) <= CLIENT_LIMITS[c], F.lit(True))
    return ok


def _ord(ts="recibido_en", ident="id_solicitud") -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(ident).alias("n"))


def _born_before(birth: Column, t: Column) -> Column:
    return birth.isNull() | (birth < t)


def _alive_at(birth: Column, death: Column, t: Column) -> Column:
    return _born_before(birth, t) & (death.isNull() | (death > t))


def broken_insert_rule() -> Column:
    """The first rule for new clients that a whole client record breaks: 'nulo', 'dni' or 'largo', as
    in `prepare_requests`; NULL when there is none. Whether its DNI is taken is not looked at."""
    too_long = F.exists(F.array(*[F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in CLIENT_LIMITS.items()]), lambda x: x)
    bad_dni = ~F.coalesce(F.col("dni").rlike(DNI_PATTERN), F.lit(False))
    return F.when(F.col("nombre").isNull() | F.col("apellido").isNull(), "nulo").when(bad_dni, "dni").when(too_long, "largo")


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Drop repeated deliveries and classify each request.

    kind: ins (insert), mod_id / del_id (procedure, by id_cliente), mod_dni / del_dni (view,
    by DNI). falla: the first rule broken whatever other requests do: 'nulo' (a name would become
    NULL), 'dni' (badly formed) or 'largo' (a value beyond its limit). ok: there is none.
    """
    r = requests.dropDuplicates(["id_solicitud"]).withColumn("ord", _ord())
    proc = F.col("via") == "procedimiento"
    op = F.col("operacion")
    kind = (
        F.when(op == "insertar", "ins")
        .when((op == "modificar") & proc, "mod_id")
        .when(op == "modificar", "mod_dni")
        .when((op == "eliminar") & proc, "del_id")
        .when(op == "eliminar", "del_dni")
    )
    k, written_by_view = F.col("kind"), F.col("via") == "vista"
    lost_name = F.when(k == "ins", _given("nombre").isNull() | _given("apellido").isNull()).when(
        k == "mod_dni", (_has("nombre") & F.col("nombre").isNull()) | (_has("apellido") & F.col("apellido").isNull()))
    bad_dni = (k == "ins") & ~F.coalesce(_given("dni").rlike(DNI_PATTERN), F.lit(False))
    fits = (
        F.when(k == "ins", _fits(["dni", "nombre", "apellido", "email"]) & (written_by_view | _fits(["telefono", "direccion"])))
        .when(k == "mod_id", _fits(CONTACT_COLUMNS))
        .when(k == "mod_dni", _fits(VIEW_COLUMNS))
        .otherwise(True)
    )
    fault = F.when(lost_name, "nulo").when(bad_dni, "dni").when(~fits, "largo")
    return r.withColumn("kind", kind).withColumn("falla", fault).withColumn("ok", F.col("falla").isNull()).where(F.col("kind").isNotNull())


def _inserted_values() -> list[Column]:
    view = F.col("via") == "vista"
    return [
        _given("dni").alias("dni"),
        _given("nombre").alias("nombre"),
        _given("apellido").alias("apellido"),
        F.when(~view, _given("telefono")).alias("telefono"),
        _given("email").alias("email"),
        F.when(~view, _given("direccion")).alias("direccion"),
    ]


@dataclass
class ClientFeedResult:
    clients: DataFrame  # the resulting client table
    log: DataFrame  # per request: id_solicitud, kind, aplicada, motivo, id_insertado, filas
    members: DataFrame  # clients the feed can reach and accepted inserts: first values, birth, death
    edits: DataFrame  # applied modifications: id_cliente, ord and the values set
    touched: DataFrame  # per surviving client touched by an applied modification: its final row
    inserted: DataFrame  # accepted inserts: id_solicitud, id_cliente
    changed_ids: DataFrame  # id_cliente of every client an applied request inserted, changed or deleted


def apply_client_feed(
    cliente: DataFrame,
    requests: DataFrame,
    venta: DataFrame,
    turno: DataFrame,
    reparacion: DataFrame,
    next_id_base: int | None = None,
) -> ClientFeedResult:
    """Apply a client request feed to a client table in (recibido_en, id_solicitud) order.

    `next_id_base` is the id after which new clients are numbered; by default the highest
    existing id. DNIs match without their trailing spaces. The three tables that may refer to
    clients are read only if the feed deletes any.
    """
    req = pin(prepare_requests(requests))
    if next_id_base is None:
        next_id_base = cliente.agg(F.max("id_cliente")).first()[0] or 0

    ins = req.where(F.col("kind") == "ins")
    ins_ok = ins.where("ok").select("id_solicitud", "ord", F.col("dni").alias("k"), *_inserted_values())
    del_id = req.where(F.col("kind") == "del_id").select("id_solicitud", "ord", "id_cliente")
    del_dni = req.where(F.col("kind") == "del_dni").select("id_solicitud", "ord", rtrim_key("dni").alias("r"))

    # Existing clients the feed can reach: by id, by normalized DNI (inserts) or by DNI (view).
    by_id = req.where(F.col("id_cliente").isNotNull() & F.col("kind").isin("mod_id", "del_id")).select(
        "id_cliente").distinct()
    by_norm = ins_ok.select(F.col("k").alias("_nk")).distinct()
    by_r = req.where(F.col("kind").isin("mod_dni", "del_dni") & F.col("dni").isNotNull()).select(
        rtrim_key("dni").alias("_rk")).distinct()
    c = cliente.select(*CLIENT_COLUMNS)
    reach = (
        c.join(by_id, "id_cliente", "left_semi")
        .unionByName(c.join(by_norm, norm(c["dni"]) == by_norm["_nk"], "left_semi"))
        .unionByName(c.join(by_r, rtrim_key(c["dni"]) == by_r["_rk"], "left_semi"))
        .dropDuplicates(["id_cliente"])
    )
    originals = pin(reach.withColumn("birth", F.lit(None).cast(req.schema["ord"].dataType)).withColumn(
        "nuevo", F.lit(False)))

    # Referenced ids that matter: reached clients and any id a new client could get.
    refs = referenced_client_ids(venta, turno, reparacion)
    if req.where(F.col("kind").isin("del_id", "del_dni")).isEmpty():
        refs = originals.select("id_cliente").limit(0)
    refs = pin(
        refs.join(originals.select("id_cliente"), "id_cliente", "left_semi").unionByName(
            refs.where(F.col("id_cliente") > F.lit(next_id_base))
        ).distinct().withColumn("ref", F.lit(True))
    )

    def members_for(accepted: DataFrame | None) -> DataFrame:
        m = originals
        if accepted is not None:
            numbered = consecutive_ids(accepted, ["ord"], "id_cliente", start=next_id_base)
            new = numbered.select(
                "id_cliente", "dni", "nombre", "apellido", "telefono", "email", "direccion",
                F.col("ord").alias("birth"), F.lit(True).alias("nuevo"), F.col("id_solicitud").alias("_origen"),
            )
            m = m.withColumn("_origen", F.lit(None).cast("bigint")).unionByName(new)
        else:
            m = m.withColumn("_origen", F.lit(None).cast("bigint"))
        m = m.join(refs, "id_cliente", "left").withColumn("ref", F.coalesce("ref", F.lit(False)))
        return with_deaths(m)

    def with_deaths(m: DataFrame) -> DataFrame:
        free = m.where(~F.col("ref"))
        # Deletes by id.
        by_id = free.select("id_cliente", "birth").join(del_id.select("id_cliente", F.col("ord").alias("t")), "id_cliente")
        # Deletes by DNI that no referenced member born earlier blocks.
        held = m.where(F.col("ref")).select(rtrim_key("dni").alias("r"), F.col("birth").alias("rb"))
        blocked = del_dni.join(held, "r").where(_born_before(F.col("rb"), F.col("ord"))).select("id_solicitud")
        open_dni = del_dni.join(blocked, "id_solicitud", "left_anti")
        by_dni = (
            free.select("id_cliente", "birth", rtrim_key("dni").alias("r"))
            .join(open_dni.select("r", F.col("ord").alias("t")), "r")
            .select("id_cliente", "birth", "t")
        )
        # A client dies once: at the first delete of either kind after its birth. Member ids are
        # unique: existing ids and the new ones above them.
        deaths = (
            by_id.unionByName(by_dni)
            .where(_born_before(F.col("birth"), F.col("t")))
            .groupBy("id_cliente")
            .agg(F.min("t").alias("death"))
        )
        return m.join(deaths, "id_cliente", "left")

    def accepted_given(members: DataFrame) -> DataFrame:
        live = members.select(norm("dni").alias("k"), F.col("birth").alias("mb"), F.col("death").alias("md"))
        refused = ins_ok.join(live, "k").where(_alive_at(F.col("mb"), F.col("md"), F.col("ord"))).select("id_solicitud")
        return ins_ok.join(refused, "id_solicitud", "left_anti")

    accepted = None
    members = members_for(None)
    while True:
        nxt = pin(accepted_given(members))
        if accepted is not None and _same_ids(accepted, nxt):
            break
        accepted = nxt
        members = pin(members_for(accepted))

    return _finish(c, req, members)


def _same_ids(a: DataFrame, b: DataFrame) -> bool:
    ka = a.select("id_solicitud").withColumn("_a", F.lit(True))
    kb = b.select("id_solicitud").withColumn("_b", F.lit(True))
    diff = ka.join(kb, "id_solicitud", "full").where(F.col("_a").isNull() | F.col("_b").isNull())
    return diff.isEmpty()


def _edit(c: str) -> Column:
    """What a modification sets a column to, as a struct (v); NULL if it leaves the column alone."""
    contact, view = F.lit(c in CONTACT_COLUMNS), F.lit(c in VIEW_COLUMNS)
    sets = F.when(F.col("kind") == "mod_id", contact).otherwise(view & _has(c))
    return F.when(sets, F.struct(_given(c).alias("v"))).alias(c)


def _finish(c: DataFrame, req: DataFrame, members: DataFrame) -> ClientFeedResult:
    # Who each modification and delete finds just before it takes effect.
    lives = members.select("id_cliente", rtrim_key("dni").alias("r"), "birth", "death", "ref")
    by_id = req.where(F.col("kind").isin("mod_id", "del_id")).select("id_solicitud", "ord", "id_cliente").join(lives.drop("r"), "id_cliente")
    by_dni = req.where(F.col("kind").isin("mod_dni", "del_dni")).select("id_solicitud", "ord", rtrim_key("dni").alias("r")).join(lives, "r")
    present = _born_before(F.col("birth"), F.col("ord")) & (F.col("death").isNull() | (F.col("death") >= F.col("ord")))
    found = pin(by_id.unionByName(by_dni.drop("r")).where(present).select("id_solicitud", "id_cliente", "ref"))

    mods = req.where(F.col("kind").isin("mod_id", "mod_dni") & F.col("ok")).select("id_solicitud", "ord", *map(_edit, EDITABLE))
    edits = found.drop("ref").join(mods, "id_solicitud").drop("id_solicitud")
    # Last applied value per (client, column); partial aggregation folds a hot client.
    last = edits.groupBy("id_cliente").agg(*[
        F.max(F.when(F.col(x).isNotNull(), F.struct("ord", F.col(x + ".v").alias("v")))).alias("_" + x) for x in EDITABLE])

    dead = members.where(F.col("death").isNotNull())
    kept = c.join(dead.where(~F.col("nuevo")).select("id_cliente"), "id_cliente", "left_anti")
    new_alive = members.where(F.col("nuevo") & F.col("death").isNull()).select(*CLIENT_COLUMNS)
    clients = kept.unionByName(new_alive).join(last, "id_cliente", "left").select("id_cliente", "dni", *[
        F.when(F.col("_" + x).isNotNull(), F.col(f"_{x}.v")).otherwise(F.col(x)).alias(x) for x in EDITABLE])
    touched_ids = edits.select("id_cliente").distinct()
    touched = clients.join(touched_ids, "id_cliente", "left_semi")

    inserted = members.where(F.col("nuevo")).select(F.col("_origen").alias("id_solicitud"), "id_cliente")
    counts = found.groupBy("id_solicitud").agg(F.count("*").cast("int").alias("n"), F.max("ref").alias("held"))
    ins, delete = F.col("kind") == "ins", F.col("kind").isin("del_id", "del_dni")
    reason = (
        F.when(~ins & F.col("n").isNull(), "inexistente")
        .when(~F.col("ok"), F.col("falla"))
        .when(ins & F.col("id_insertado").isNull(), "duplicado")
        .when(delete & F.col("held"), "referenciado")
    )
    log = (
        req.select("id_solicitud", "kind", "ok", "falla").join(counts, "id_solicitud", "left")
        .join(inserted.withColumnRenamed("id_cliente", "id_insertado"), "id_solicitud", "left")
        .withColumn("motivo", reason)
        .select("id_solicitud", "kind", F.col("motivo").isNull().alias("aplicada"), "motivo", "id_insertado",
                F.when(F.col("motivo").isNotNull(), 0).when(ins, 1).otherwise(F.col("n")).alias("filas"))
    )
    changed_ids = inserted.select("id_cliente").unionByName(dead.select("id_cliente")).unionByName(touched_ids).distinct()
    return ClientFeedResult(clients, log, members, edits, touched, inserted, changed_ids)


def versions(cliente: DataFrame, result: ClientFeedResult) -> DataFrame:
    """Every version of every client with its period of validity (desde, hasta).

    A client's first version is its stored row or its insertion; each applied modification that
    changes a value starts the next. The values before a modification are looked up in buckets of
    days, and versions are numbered along one range-partitioned order, so one client with a
    large share of all requests is spread over many tasks."""
    members = result.members
    values = [*EDITABLE, "dni"]
    births = members.select("id_cliente", F.col("birth").alias("ord"), *[F.struct(F.col(x).alias("v")).alias(x) for x in values])
    edits = result.edits.withColumn("dni", F.lit(None).cast(births.schema["dni"].dataType))
    events = births.withColumn("_first", F.lit(True)).unionByName(edits.withColumn("_first", F.lit(False)))
    day = F.coalesce(F.datediff(F.col("ord.t"), F.lit("1970-01-01").cast("date")), F.lit(-100_000))
    seen = last_before(events.withColumn("_day", day), "id_cliente", ["ord"], "_day", values, width=7)
    changed = F.lit(False)
    for x in EDITABLE:
        changed = changed | (F.col(x).isNotNull() & ~F.col(x + ".v").eqNullSafe(F.col(f"l_{x}.v")))
    started = seen.where(F.col("_first") | changed).select("id_cliente", "ord", *[F.coalesce(x, "l_" + x).getField("v").alias(x) for x in values])

    numbered = pin(consecutive_ids(started, ["id_cliente", "ord"], "_g"))
    firsts = numbered.groupBy("id_cliente").agg(F.min("_g").alias("_first"))
    nexts = numbered.select("id_cliente", (F.col("_g") - 1).alias("_g"), F.col("ord").alias("_next"))
    reached = (
        numbered.join(firsts, "id_cliente").join(nexts, ["_g", "id_cliente"], "left")
        .join(members.where("death IS NOT NULL").select("id_cliente", "death"), "id_cliente", "left")
        .select("id_cliente", (F.col("_g") - F.col("_first") + 1).alias("version"), F.col("ord.t").alias("desde"),
                F.coalesce("_next", "death").getField("t").alias("hasta"), *CLIENT_COLUMNS[1:])
    )
    never = F.lit(None).cast("timestamp_ntz")
    others = cliente.select(*CLIENT_COLUMNS).join(members.select("id_cliente"), "id_cliente", "left_anti").select(
        "id_cliente", F.lit(1).cast("bigint").alias("version"), never.alias("desde"), never.alias("hasta"), *CLIENT_COLUMNS[1:])
    return reached.unionByName(others)


def touched_client_ids(result: ClientFeedResult) -> DataFrame:
    return result.changed_ids


def delete_outcomes(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Per delete-by-id request: id_solicitud, id_cliente, filas_eliminadas, bloqueada."""
    req = requests.dropDuplicates(["id_solicitud"]).select("id_solicitud", "id_cliente")
    return log.where(F.col("kind") == "del_id").join(req, "id_solicitud").select(
        "id_solicitud", "id_cliente", F.col("filas").alias("filas_eliminadas"),
        F.coalesce(F.col("motivo") == "referenciado", F.lit(False)).alias("bloqueada"),
    )


def surrogate_ids_for_inserts(cliente: DataFrame, requests: DataFrame) -> DataFrame:
    """Every insert request, deduplicated, numbered after the highest client id in
    (recibido_en, id_solicitud) order, without validation."""
    base = cliente.agg(F.max("id_cliente")).first()[0] or 0
    ins = requests.where(F.col("operacion") == "insertar").dropDuplicates(["id_solicitud"]).select(
        "id_solicitud", "recibido_en")
    return consecutive_ids(ins, ["recibido_en", "id_solicitud"], "id_cliente", start=base).select(
        "id_solicitud", "id_cliente")
