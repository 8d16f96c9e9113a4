"""The bucketed last-value lookup agrees with a plain ordered window, hot key included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from motorledger.operators.asof import last_before


def test_last_before_matches_a_single_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        lote = rng.randint(0, 50)
        k = rng.randint(0, 1)
        v = rng.choice([None, None, rng.randint(0, 9)])
        rows.append((key, lote, k, i, v, rng.choice([None, 0, 1])))
    df = spark.createDataFrame(rows, "key int, lote long, k int, i int, v int, m int").withColumn(
        "so", F.struct(F.col("lote").alias("lote"), F.col("i").alias("i")))
    got = last_before(df, "key", ["so", "k"], "so.lote", ["v"], ["m"], width=4).select("i", "l_v", "m_m")
    w = Window.partitionBy("key").orderBy("so", "k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("i", F.last("v", ignorenulls=True).over(w).alias("l_v"), F.max("m").over(w).alias("m_m"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
