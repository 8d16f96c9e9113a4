"""Jobs that change stock and delete headers with their lines, writing the new tables.

Each job writes its new tables to a fresh folder (never over the input) and returns the rows
its question asks for, read back from what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.functions.columns import norm, ts_lit
from motorledger.operators import stock as S
from motorledger.sources.tables import Tables, new_output_dir, write_parquet


def delete_sales_cascade(
    spark: SparkSession, tables_dir: str, cutoff: str = "2023-07-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """Delete sales dated before the cutoff with their lines, releasing the vehicles those
    lines had sold; returns the vehicles whose status changed."""
    t = Tables(spark, tables_dir)
    doomed = t["venta"].where(F.col("fecha") < ts_lit(cutoff)).select("id_venta")
    venta, lines, vehiculo, changed = S.delete_sales_cascade(t["venta"], t["detalle_venta"], t["vehiculo"], doomed)
    out = out_dir or new_output_dir(spark, "delete_sales_cascade")
    write_parquet(venta, os.path.join(out, "venta"))
    write_parquet(lines, os.path.join(out, "detalle_venta"))
    write_parquet(vehiculo, os.path.join(out, "vehiculo"))
    return write_parquet(changed, os.path.join(out, "vehiculos_liberados"))


DELETE_SALES_CASCADE_SQL = """
SELECT id_vehiculo, estado AS estado_antes, 'disponible' AS estado FROM vehiculo
WHERE lower(rtrim(estado, ' ')) = 'vendido' AND id_vehiculo IN (
  SELECT id_vehiculo FROM detalle_venta WHERE id_venta IN (SELECT id_venta FROM venta WHERE fecha < TIMESTAMP '2023-07-01 00:00:00'))
"""


def delete_repairs_cascade(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled repairs with their part lines; returns lines removed per repair."""
    t = Tables(spark, tables_dir)
    doomed = t["reparacion"].where(norm("estado") == "cancelada").select("id_reparacion")
    rep, lines, removed = S.delete_repairs_cascade(t["reparacion"], t["reparacion_repuesto"], doomed)
    out = out_dir or new_output_dir(spark, "delete_repairs_cascade")
    write_parquet(rep, os.path.join(out, "reparacion"))
    write_parquet(lines, os.path.join(out, "reparacion_repuesto"))
    return write_parquet(removed, os.path.join(out, "reparaciones_borradas"))


DELETE_REPAIRS_CASCADE_SQL = """
SELECT r.id_reparacion, count(DISTINCT l.id_detalle) AS lineas
FROM reparacion r LEFT JOIN (SELECT DISTINCT * FROM reparacion_repuesto) l USING (id_reparacion)
WHERE lower(rtrim(r.estado, ' ')) = 'cancelada' GROUP BY 1
"""


def mark_vehicles_sold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every vehicle found on a sale line becomes sold; writes the new vehicle table."""
    t = Tables(spark, tables_dir)
    new = S.mark_vehicles_sold(t["vehiculo"], t["detalle_venta"])
    out = out_dir or new_output_dir(spark, "mark_vehicles_sold")
    return write_parquet(new, os.path.join(out, "vehiculo")).select("id_vehiculo", "estado")


def release_vehicles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sold vehicles whose lines the feed deletes become available; writes the new table."""
    t = Tables(spark, tables_dir)
    gone = S.deleted_sale_lines(t["detalle_venta"], t["cambio_linea"])
    new = S.release_vehicles(t["vehiculo"], gone)
    out = out_dir or new_output_dir(spark, "release_vehicles")
    return write_parquet(new, os.path.join(out, "vehiculo")).select("id_vehiculo", "estado")


MARK_VEHICLES_SOLD_SQL = """
SELECT id_vehiculo, CASE WHEN id_vehiculo IN (SELECT id_vehiculo FROM detalle_venta) THEN 'vendido' ELSE estado END estado
FROM vehiculo
"""


RELEASE_VEHICLES_SQL = """
SELECT id_vehiculo, CASE WHEN lower(rtrim(estado, ' ')) = 'vendido' AND id_vehiculo IN (
    SELECT id_vehiculo FROM detalle_venta WHERE id_detalle IN (
      SELECT id_detalle_venta FROM cambio_linea WHERE destino = 'venta' AND operacion = 'baja'))
  THEN 'disponible' ELSE estado END estado
FROM vehiculo
"""
