"""Streaming jobs: tables and feeds read as they arrive, surviving stops and restarts.

Each job reads its input with Structured Streaming from a folder of arriving Parquet files
(by default the table's own file in a tables folder), keeps progress and operator state in
a checkpoint under its output folder, and writes what each micro-batch produces with the
restart-safe sinks of `motorledger.streaming.state`. Running a job again on the same output
folder resumes where it stopped: files already processed are not read again and a replayed
micro-batch changes nothing. After the available input is processed, the job returns the
current result.

Built-in stateful operators do the incremental work where they can (running aggregations,
de-duplication); the two change feeds apply each micro-batch with the same set-based
engines as the batch jobs, on the state that earlier micro-batches left.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.functions.columns import norm, subtotal, ts_lit
from motorledger.operators import clients as C
from motorledger.operators import line_feed as LF
from motorledger.operators.lines import distinct_lines
from motorledger.schema import FEEDS, MONEY, SALE_TOTAL, SUM_MONEY, TABLES
from motorledger.sources.tables import Tables, checkpoint_root, new_output_dir
from motorledger.streaming.state import Changelog

LATE_LIMIT = dt.timedelta(days=10)  # requests and changes arrive at most this late
LATE_FLAG = dt.timedelta(hours=1)  # a request received later than this counts as late


def arriving(spark: SparkSession, tables_dir: str, name: str, glob: str | None = None, max_files: int = 1) -> DataFrame:
    """A table or feed read as a stream of arriving files, oldest first."""
    schema = TABLES[name].struct if name in TABLES else FEEDS[name]
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob or f"{name}.parquet")
        .option("maxFilesPerTrigger", max_files)
        .parquet(tables_dir)
    )


def _run(query_df: DataFrame, handler, out: str, mode: str = "append") -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    checkpoint_root(spark)
    return out_dir or new_output_dir(spark, job)


# ---- running aggregations --------------------------------------------------------------------

def stream_sale_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """Running line count and computed total per sale as sale lines stream in."""
    out = _out(spark, "stream_sale_totals", out_dir)
    log = Changelog(spark, os.path.join(out, "totales"))
    lines = arriving(spark, stream_dir or tables_dir, "detalle_venta", glob, max_files)
    agg = lines.groupBy("id_venta").agg(F.count(F.lit(1)).alias("lineas"), F.sum(subtotal()).alias("total_calc"))
    _run(agg, lambda df, b: log.append(df, b), out, "update")
    latest = log.latest(["id_venta"])
    venta = Tables(spark, tables_dir)["venta"].select("id_venta")
    if latest is None:
        return venta.select("id_venta", F.lit(0).cast("bigint").alias("lineas"), F.lit(None).cast(SUM_MONEY).alias("total_calc"))
    return venta.join(latest, "id_venta", "left").select(
        "id_venta", F.coalesce("lineas", F.lit(0)).cast("bigint").alias("lineas"), F.col("total_calc").cast(SUM_MONEY).alias("total_calc"))


def stream_repair_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """Running parts total per repair; a line id already seen is a repeated delivery."""
    out = _out(spark, "stream_repair_totals", out_dir)
    log = Changelog(spark, os.path.join(out, "totales"))
    lines = arriving(spark, stream_dir or tables_dir, "reparacion_repuesto", glob, max_files).dropDuplicates(["id_detalle"])
    agg = lines.groupBy("id_reparacion").agg(F.count(F.lit(1)).alias("lineas"), F.sum(subtotal()).alias("total_calc"))
    _run(agg, lambda df, b: log.append(df, b), out, "update")
    latest = log.latest(["id_reparacion"])
    if latest is None:
        return spark.createDataFrame([], "id_reparacion bigint, lineas bigint, total_calc decimal(38,2)")
    return latest.select("id_reparacion", F.col("lineas").cast("bigint"), F.col("total_calc").cast(SUM_MONEY))


def stream_appointments_per_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """Appointments per day and normalized status, counted as they stream in; none is late."""
    out = _out(spark, "stream_appointments_per_day", out_dir)
    log = Changelog(spark, os.path.join(out, "conteos"))
    turnos = arriving(spark, stream_dir or tables_dir, "turno", glob, max_files)
    agg = turnos.groupBy(F.to_date("fecha_hora").alias("dia"), norm("estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("turnos"))
    _run(agg, lambda df, b: log.append(df, b), out, "update")
    latest = log.latest(["dia", "estado"])
    if latest is None:
        return spark.createDataFrame([], "dia date, estado string, turnos bigint")
    return latest.select("dia", "estado", "turnos")


def stream_requests_per_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """Client requests per sending day and operation, accepting those received less than ten
    days after sending; later ones are reported, repeated deliveries count once."""
    out = _out(spark, "stream_requests_per_day", out_dir)
    counts = Changelog(spark, os.path.join(out, "conteos"))
    late = Changelog(spark, os.path.join(out, "descartadas"))
    reqs = arriving(spark, stream_dir or tables_dir, "solicitud_cliente", glob, max_files).dropDuplicates(["id_solicitud"])
    in_time = F.col("recibido_en") < F.timestamp_add("DAY", F.lit(LATE_LIMIT.days), F.col("solicitado_en"))

    def handle(df: DataFrame, b: int) -> None:
        counted = df.where(in_time).groupBy(F.to_date("solicitado_en").alias("dia"), "operacion").agg(
            F.count(F.lit(1)).alias("solicitudes"),
            F.count(F.when(F.col("recibido_en") > F.timestamp_add("HOUR", F.lit(1), F.col("solicitado_en")), 1)).alias("tardias"),
        )
        counts.append(counted, b)
        late.append(df.where(~in_time).select("id_solicitud", "solicitado_en", "recibido_en", "operacion"), b)

    _run(reqs, handle, out)
    got = counts.once_per_batch(["dia", "operacion"])
    if got is None:
        return spark.createDataFrame([], "dia date, operacion string, solicitudes bigint, tardias bigint")
    return got.groupBy("dia", "operacion").agg(
        F.sum("solicitudes").cast("bigint").alias("solicitudes"), F.sum("tardias").cast("bigint").alias("tardias"))


def stream_vehicle_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """Vehicles marked sold as sale lines stream in, over the stored vehicle states."""
    out = _out(spark, "stream_vehicle_status", out_dir)
    log = Changelog(spark, os.path.join(out, "vendidos"))
    vehiculo = Tables(spark, tables_dir)["vehiculo"]
    known = vehiculo.select("id_vehiculo")
    lines = arriving(spark, stream_dir or tables_dir, "detalle_venta", glob, max_files)

    def handle(df: DataFrame, b: int) -> None:
        sold = df.select("id_vehiculo").where(F.col("id_vehiculo").isNotNull()).distinct()
        log.append(sold.join(known, "id_vehiculo", "left_semi").withColumn("estado", F.lit("vendido")), b)

    _run(lines, handle, out)
    sold = log.read()
    if sold is None:
        return vehiculo.select("id_vehiculo", "estado")
    hit = sold.select("id_vehiculo").distinct().withColumn("_sold", F.lit(True))
    return vehiculo.join(hit, "id_vehiculo", "left").select(
        "id_vehiculo", F.when(F.col("_sold"), F.lit("vendido")).otherwise(F.col("estado")).alias("estado"))


# ---- change feeds ----------------------------------------------------------------------------

def stream_client_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """The client request feed applied micro-batch by micro-batch, in arrival order, with the
    rules of the batch job; returns the client table after the available feed.

    Repeated deliveries are dropped by the stream's own de-duplication state. Each micro-batch
    stores the clients it inserted or changed and the ids it deleted; the client table is the
    given one with each client's newest change."""
    out = _out(spark, "stream_client_requests", out_dir)
    t = Tables(spark, tables_dir)
    clients, ids, requests = (Changelog(spark, os.path.join(out, name)) for name in ("cliente", "contador", "solicitudes"))
    reqs = arriving(spark, stream_dir or tables_dir, "solicitud_cliente", glob, max_files).dropDuplicates(["id_solicitud"])
    base = t["cliente"].select(*C.CLIENT_COLUMNS)

    def handle(df: DataFrame, b: int) -> None:
        given = ids.read(before=b)
        top = given.agg(F.max("id_cliente")).first()[0] if given is not None else None
        top = top or base.agg(F.max("id_cliente")).first()[0] or 0
        res = C.apply_client_feed(clients.over(base, "id_cliente", before=b), df, t["venta"], t["turno"], t["reparacion"], next_id_base=top)
        gone = res.changed_ids.join(res.clients.select("id_cliente"), "id_cliente", "left_anti")
        clients.append_changes(res.clients.join(res.changed_ids, "id_cliente", "left_semi"), gone, b)
        ids.append(res.inserted.agg(F.max("id_cliente").alias("id_cliente")).where("id_cliente IS NOT NULL"), b)
        requests.append(res.log, b)

    _run(reqs, handle, out)
    return clients.over(base, "id_cliente")


def _ready_lotes(held: DataFrame, clock, final: bool) -> DataFrame:
    """Lotes whose changes have all arrived: every lote up to the greatest one such that it
    and all lower held lotes were first seen at least the late limit before the clock (or all
    of them, at the end of the feed)."""
    first_seen = held.groupBy("lote").agg(F.min("recibido_en").alias("_first"))
    if final:
        return first_seen.select("lote")
    if clock is None:
        return first_seen.where(F.lit(False)).select("lote")
    cutoff = clock - LATE_LIMIT
    not_ready = first_seen.where(F.col("_first") >= ts_lit(cutoff)).agg(F.min("lote")).first()[0]
    if not_ready is None:
        return first_seen.select("lote")
    return first_seen.where(F.col("lote") < not_ready).select("lote")


LINE_STATE_KEYS = {
    "detalle_venta": "id_detalle", "venta": "id_venta", "vehiculo": "id_vehiculo",
    "reparacion_repuesto": "id_detalle", "reparacion": "id_reparacion",
}
COUNTERS = "venta bigint, reparacion bigint, reloj timestamp_ntz"


def stream_line_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        glob: str | None = None, max_files: int = 1, stream_dir: str | None = None) -> DataFrame:
    """The sale-line and repair-line change feed applied as it arrives: a statement waits
    until all its changes can have arrived, then statements apply in lote order with the
    rules of the batch jobs. Returns every sale's and repair's total after the feed.

    Each micro-batch stores the lines, totals and vehicle states it changed and its statements.
    Statements still held when the available input ends are applied too, and stored in a folder
    of that run (`cierres`): the stream goes on holding them, as more of their changes may come."""
    out = _out(spark, "stream_line_changes", out_dir)
    t = Tables(spark, tables_dir)
    changes = arriving(spark, stream_dir or tables_dir, "cambio_linea", glob, max_files).dropDuplicates(["id_cambio"])
    feed_cols = [f.name for f in FEEDS["cambio_linea"].fields]
    base = {
        "detalle_venta": t["detalle_venta"].select("id_detalle", "id_venta", "id_vehiculo", "cantidad", "precio_unit"),
        "venta": t["venta"].select("id_venta", "total"),
        "vehiculo": t["vehiculo"],
        "reparacion_repuesto": distinct_lines(t["reparacion_repuesto"]).select(
            "id_detalle", "id_reparacion", "id_repuesto", "cantidad", "precio_unit"),
        "reparacion": t["reparacion"].select("id_reparacion", "total"),
    }

    def logs(root: str) -> dict[str, Changelog]:
        return {n: Changelog(spark, os.path.join(root, n)) for n in (*LINE_STATE_KEYS, "contadores", "pendientes", "sentencias")}

    state = logs(os.path.join(out, "estado"))

    def apply(fresh: DataFrame, before: int | None, target: dict[str, Changelog], batch: int) -> None:
        """Apply what is complete (with no `before`: all that is held) and store the changes in `target`."""
        cur = {n: state[n].over(base[n], k, before) for n, k in LINE_STATE_KEYS.items()}
        known = state["contadores"].read(before)
        last = known.orderBy(F.desc("_batch")).first() if known is not None else None
        held = state["pendientes"].read(before)
        if last is None:
            tops = [base[n].agg(F.max("id_detalle")).first()[0] or 0 for n in ("detalle_venta", "reparacion_repuesto")]
            clock = None
        else:
            tops, clock = [last["venta"], last["reparacion"]], last["reloj"]
        arrived = fresh.agg(F.max("recibido_en")).first()[0]
        clock = max((c for c in (clock, arrived) if c is not None), default=None)
        waiting = fresh.select(*feed_cols)
        if held is not None and last is not None:
            waiting = waiting.unionByName(held.where(F.col("_batch") == last["_batch"]).dropDuplicates(["id_cambio"]).select(*feed_cols))
        ready = _ready_lotes(waiting, clock, final=before is None)
        now = waiting.join(ready, "lote", "left_semi")
        sale = LF.apply_line_feed(LF.SALES, now, cur["detalle_venta"], cur["venta"], t["vehiculo"], SALE_TOTAL,
                                  cur["vehiculo"], next_line_base=tops[0])
        repair = LF.apply_line_feed(LF.REPAIRS, now, cur["reparacion_repuesto"], cur["reparacion"], t["repuesto"], MONEY,
                                    next_line_base=tops[1])
        target["detalle_venta"].append_changes(sale.line_changes, sale.line_removals, batch)
        target["venta"].append_changes(sale.total_changes, None, batch)
        target["vehiculo"].append_changes(sale.vehicle_changes, None, batch)
        target["reparacion_repuesto"].append_changes(repair.line_changes, repair.line_removals, batch)
        target["reparacion"].append_changes(repair.total_changes, None, batch)
        target["sentencias"].append(sale.statements.unionByName(repair.statements), batch)
        target["pendientes"].append(waiting.join(ready, "lote", "left_anti"), batch)
        counters = (tops[0] + sale.new_ids.count(), tops[1] + repair.new_ids.count(), clock)
        target["contadores"].append(spark.createDataFrame([counters], COUNTERS), batch)
        for r in (sale, repair):
            r.release()

    _run(changes, lambda df, b: apply(df, b, state, b), out)
    closing = logs(os.path.join(out, "cierres", uuid.uuid4().hex))
    apply(spark.createDataFrame([], FEEDS["cambio_linea"]), None, closing, 0)
    totals = []
    for name in ("venta", "reparacion"):
        key = LINE_STATE_KEYS[name]
        stored = closing[name].over(state[name].over(base[name], key), key)
        totals.append(stored.select(F.lit(name).alias("destino"), F.col(key).alias("id"), F.col("total").cast(SALE_TOTAL).alias("total")))
    return totals[0].unionByName(totals[1])
