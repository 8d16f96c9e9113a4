"""What streaming jobs keep between micro-batches: plain Parquet, partitioned by micro-batch.

Structured Streaming keeps source progress and operator state in the query checkpoint, and runs
a micro-batch again if it failed. So a batch only ever reads what earlier batches wrote, and
adds rows under its own number: a repeated batch adds the same rows again, which readers fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, pattern: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


class Changelog:
    """Rows tagged with the micro-batch that wrote them. Reads may be limited to batches before one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("_batch").parquet(self.root)

    def read(self, before: int | None = None) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.root}/_batch=*"):  # empty batches leave no folder of their own
            return None
        rows = self.spark.read.parquet(self.root).withColumn("_batch", F.col("_batch").cast("bigint"))
        return rows if before is None else rows.where(F.col("_batch") < before)

    def latest(self, keys: list[str], before: int | None = None) -> DataFrame | None:
        """The newest row per key, by one aggregation."""
        df = self.read(before)
        if df is None:
            return None
        others = [c for c in df.columns if c not in (*keys, "_batch")]
        newest = df.groupBy(*keys).agg(F.max(F.struct("_batch", *others)).alias("_r"))
        return newest.select(*keys, *[F.col("_r." + c).alias(c) for c in others])

    def once_per_batch(self, keys: list[str]) -> DataFrame | None:
        """Every batch's rows once, even if a batch was appended twice."""
        df = self.read()
        if df is None:
            return None
        return df.dropDuplicates(["_batch", *keys]).drop("_batch")

    def append_changes(self, changed: DataFrame, removed: DataFrame | None, batch_id: int) -> None:
        """Record new and changed rows, and the keys (the only column of `removed`) that went."""
        rows = changed.withColumn("_borrado", F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.withColumn("_borrado", F.lit(True)), allowMissingColumns=True)
        self.append(rows, batch_id)

    def over(self, base: DataFrame, key: str, before: int | None = None) -> DataFrame:
        """`base` with the recorded changes applied, the newest per key."""
        newest = self.latest([key], before)
        if newest is None:
            return base
        kept = base.join(newest.select(key), key, "left_anti").select(*base.columns)
        return kept.unionByName(newest.where("NOT _borrado").select(*base.columns))
