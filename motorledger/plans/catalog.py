"""SQL access: the tables, the views and the age function registered in a Spark session.

After `register_catalog(spark, tables_dir)`, SQL users can query the ten tables and two feeds
by name, the basic client view (`vista_cliente_basica`), the computed-total views
(`ventas_con_total_calc`, `reparaciones_con_total_calc`) and call `edad(fecha_nacimiento,
a_fecha)`. Views are definitions, not copies: each query is planned against the Parquet files,
so filters and column pruning still reach the scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from motorledger.operators import lines as L
from motorledger.operators import reports as R
from motorledger.schema import FEEDS, TABLES
from motorledger.sources.tables import Tables

VIEWS = ("vista_cliente_basica", "ventas_con_total_calc", "reparaciones_con_total_calc")

# Whole years from a birth date to a date, one less while that year's birthday is ahead;
# a 29 February birthday falls on 1 March in other years.
AGE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION edad(fecha_nacimiento DATE, a_fecha DATE)
RETURNS INT
RETURN CAST(year(a_fecha) - year(fecha_nacimiento)
  - CASE WHEN month(fecha_nacimiento) * 100 + day(fecha_nacimiento) > month(a_fecha) * 100 + day(a_fecha)
         THEN 1 ELSE 0 END AS INT)
"""


def register_catalog(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register tables, feeds, views and the age function; returns the names registered."""
    t = Tables(spark, tables_dir)
    names = []
    for name in list(TABLES) + list(FEEDS):
        t[name].createOrReplaceTempView(name)
        names.append(name)
    R.client_basic(t["cliente"]).createOrReplaceTempView("vista_cliente_basica")
    L.headers_with_calc_total(t["venta"], t["detalle_venta"], "id_venta").createOrReplaceTempView("ventas_con_total_calc")
    L.headers_with_calc_total(
        t["reparacion"], L.distinct_lines(t["reparacion_repuesto"]), "id_reparacion"
    ).createOrReplaceTempView("reparaciones_con_total_calc")
    spark.sql(AGE_FUNCTION_SQL)
    return names + list(VIEWS) + ["edad"]
