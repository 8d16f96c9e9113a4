"""Approximate reports: cheap at any scale, within a stated error.

Distinct buyers use HyperLogLog++ sketches, quantiles use Spark's Greenwald-Khanna
summaries, and the top parts are found with a distributed top-k over partial counts. None of
them gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.operators.lines import distinct_lines, line_sums
from motorledger.sources.tables import Tables

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_buyers_per_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying clients per month of sales (relative standard error rsd)."""
    venta = Tables(spark, tables_dir)["venta"]
    return venta.groupBy(F.trunc(F.to_date("fecha"), "month").alias("mes")).agg(
        F.approx_count_distinct("id_cliente", rsd).cast("double").alias("clientes")
    )


def approx_repair_total_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of repair parts totals from the distinct lines.

    Rank error is at most n / accuracy."""
    rr = Tables(spark, tables_dir)["reparacion_repuesto"]
    totals = line_sums(distinct_lines(rr), "id_reparacion").select(F.col("suma").cast("double").alias("v"))
    qs = totals.agg(F.percentile_approx("v", list(QUANTILES), accuracy).alias("p"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("p").alias("valor"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.valor").cast("double").alias("valor"))


def approx_top_parts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k spare parts on the most repair lines, rows repeated whole counting once.

    Counts are exact (partial aggregation folds even the hottest part); the top k is taken
    with a distributed ordered take."""
    rr = Tables(spark, tables_dir)["reparacion_repuesto"]
    counts = distinct_lines(rr).groupBy("id_repuesto").agg(F.count(F.lit(1)).cast("double").alias("lineas"))
    return counts.orderBy(F.desc("lineas"), F.asc("id_repuesto")).limit(k)
