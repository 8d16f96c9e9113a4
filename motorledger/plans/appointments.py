"""Jobs that turn workshop appointments into repair orders."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.functions.columns import norm, ts_lit
from motorledger.operators.changes import append_batches
from motorledger.sources.tables import Tables, new_output_dir, write_parquet


def open_repairs_for_appointments(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 12, 1), id_usuario: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Open a repair order for every pending appointment from `as_of` on, to be done by one mechanic.

    The appointments of one hour are one insert: if its mechanic or any of its clients or vehicles
    is unknown, none of that hour's orders is opened and the hour is reported with the reasons.
    Writes the repair table with the new orders and the refused hours; returns the new orders."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "open_repairs_for_appointments")
    pending = t["turno"].where((F.col("fecha_hora") >= ts_lit(as_of)) & (norm("estado") == "pendiente"))
    orders = pending.select(
        "id_vehiculo", "id_cliente", F.lit(id_usuario).cast("bigint").alias("id_usuario"), F.to_date("fecha_hora").alias("fecha_inicio"),
        F.lit("pendiente").alias("estado"), "fecha_hora", "id_turno", F.hour("fecha_hora").alias("hora"))
    repairs, opened, refused = append_batches(t, "reparacion", orders, ["fecha_inicio", "hora"], as_of, ["fecha_hora", "id_turno"])
    write_parquet(repairs, os.path.join(out, "reparacion"))
    write_parquet(refused, os.path.join(out, "rechazos"))
    return write_parquet(opened, os.path.join(out, "nuevas"))


OPEN_REPAIRS_FOR_APPOINTMENTS_SQL = """
WITH pending AS (
    SELECT *, date_trunc('hour', fecha_hora) AS hora,
           id_cliente IN (SELECT id_cliente FROM cliente) AND id_vehiculo IN (SELECT id_vehiculo FROM vehiculo)
           AND 3 IN (SELECT id_usuario FROM usuario) AS known
    FROM turno WHERE fecha_hora >= TIMESTAMP '2025-12-01' AND lower(rtrim(estado, ' ')) = 'pendiente'
), accepted AS (SELECT * FROM pending WHERE hora NOT IN (SELECT hora FROM pending WHERE known IS NOT TRUE))
SELECT (SELECT max(id_reparacion) FROM reparacion) + row_number() OVER (ORDER BY fecha_hora, id_turno) AS id_reparacion,
       id_vehiculo, id_cliente, 3 AS id_usuario, fecha_hora::DATE AS fecha_inicio, NULL::DATE AS fecha_fin,
       'pendiente' AS estado, 0::DECIMAL(12, 2) AS total
FROM accepted
"""
