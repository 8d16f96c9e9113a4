"""Consecutive surrogate keys at scale.

A global `row_number()` over an ordering pulls every row into one task. Instead, rows are
range-partitioned on the order key and sorted within each partition; a row's position in its
partition comes from `monotonically_increasing_id()` (partition index in the upper bits, the
position below). The per-partition row counts, one row per partition, are prefix-summed and
broadcast back as offsets. The result does not depend on how the input was split or stored,
only on the stated order, which must be total (end it with a unique column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorledger.sources.tables import pin

_POSITION_BITS = 33


def consecutive_ids(
    df: DataFrame, order_by: list[str], id_col: str, start: int = 0, num_partitions: int | None = None
) -> DataFrame:
    """Add `id_col` = start + 1, start + 2, ... following `order_by`."""
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_m", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_m"), _POSITION_BITS))
        .withColumn("_pos", F.col("_m").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_m")
    )
    # Pin the numbered partitions so the counts and the rows come from one computation.
    ranged = pin(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window over them is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_off")
    )
