"""Line change jobs: apply the sale-line and repair-line statements of the change feed.

Each job writes the new line table, the new parent totals, the statement log and (for
sales) the new vehicle states to a fresh folder, and returns every parent's stored total.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from motorledger.operators import line_feed as LF
from motorledger.schema import MONEY, SALE_TOTAL
from motorledger.sources.tables import Tables, new_output_dir, write_parquet


def sale_line_feed(t: Tables) -> LF.LineFeedResult:
    lines = t["detalle_venta"].select("id_detalle", "id_venta", "id_vehiculo", "cantidad", "precio_unit")
    return LF.apply_line_feed(LF.SALES, t["cambio_linea"], lines, t["venta"], t["vehiculo"], SALE_TOTAL, t["vehiculo"])


def repair_line_feed(t: Tables) -> LF.LineFeedResult:
    lines = t["reparacion_repuesto"].select("id_detalle", "id_reparacion", "id_repuesto", "cantidad", "precio_unit")
    return LF.apply_line_feed(LF.REPAIRS, t["cambio_linea"], lines, t["reparacion"], t["repuesto"], MONEY, repeated_lines=True)


def _store(spark, res: LF.LineFeedResult, job: str, names: dict[str, str], out_dir: str | None) -> DataFrame:
    out = out_dir or new_output_dir(spark, job)
    lines = write_parquet(res.lines, os.path.join(out, names["lines"]))
    write_parquet(res.statements, os.path.join(out, "sentencias"))
    if res.vehicles is not None:
        write_parquet(res.vehicles, os.path.join(out, "vehiculo"))
    totals = write_parquet(res.totals_of(lines), os.path.join(out, names["totals"]))
    res.release()
    return totals


def apply_sale_line_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sale-line statements with the sold-vehicle guard, stock changes and total upkeep;
    returns every sale's stored total afterwards."""
    res = sale_line_feed(Tables(spark, tables_dir))
    return _store(spark, res, "apply_sale_line_changes", {"lines": "detalle_venta", "totals": "venta_totales"}, out_dir)


def apply_repair_line_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair part-line statements with repair-total upkeep; returns every repair's total."""
    res = repair_line_feed(Tables(spark, tables_dir))
    return _store(spark, res, "apply_repair_line_changes", {"lines": "reparacion_repuesto", "totals": "reparacion_totales"}, out_dir)


def line_statement_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of every sale-line and repair-line statement: whether it was accepted, the first
    reason against it, and how many lines it inserted, updated or removed."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "line_statement_log")
    results = [sale_line_feed(t), repair_line_feed(t)]
    log = write_parquet(results[0].statements.unionByName(results[1].statements), os.path.join(out, "sentencias"))
    for res in results:
        res.release()
    return log
