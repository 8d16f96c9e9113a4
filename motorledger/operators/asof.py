""""Last value before this row" per key, without putting a hot key in one task.

Rows of a key are ordered by statement; for each row we want, per value column, the last
non-NULL value among earlier rows of the same key (and the running maximum of some columns).
A plain window partitioned by the key sends every row of a key to one task. Here rows are
also cut into buckets of consecutive lotes: a window inside each (key, bucket) gives the value
from earlier rows of the same bucket, and a second, tiny window over one summary row per
(key, bucket) carries in the value from earlier buckets. A key with a third of all rows is
then spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_LOTES = 4096  # consecutive lotes per bucket


def last_before(
    df: DataFrame, key: str, order: list[str], lote: str, values: list[str], maxima: list[str] = (),
    width: int = BUCKET_LOTES,
) -> DataFrame:
    """Add l_<c> (last non-NULL c before the row) for c in `values` and m_<c> (greatest c
    before the row) for c in `maxima`. `order` must order rows of a key consistently with
    the integer column path `lote` (rows of an earlier lote come first)."""
    b = df.withColumn("_b", F.expr(f"{lote} div {width}"))
    w_in = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = b.select(
        "*",
        *[F.last(c, ignorenulls=True).over(w_in).alias("_in_" + c) for c in values],
        *[F.max(c).over(w_in).alias("_inm_" + c) for c in maxima],
    )
    ordering: list[Column] = [F.col(o) for o in order]
    summary = b.groupBy(key, "_b").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*ordering, F.col(c).alias("_v")))).getField("_v").alias("_bl_" + c)
          for c in values],
        *[F.max(c).alias("_bm_" + c) for c in maxima],
    )
    w_b = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key, "_b",
        *[F.last("_bl_" + c, ignorenulls=True).over(w_b).alias("_c_" + c) for c in values],
        *[F.max("_bm_" + c).over(w_b).alias("_cm_" + c) for c in maxima],
    )
    joined = inside.join(carry, [key, "_b"], "left")
    return joined.select(
        *df.columns,
        *[F.coalesce("_in_" + c, "_c_" + c).alias("l_" + c) for c in values],
        *[F.greatest("_inm_" + c, "_cm_" + c).alias("m_" + c) for c in maxima],
    )
