"""Quality rules for text: plain counts, and a likelihood ratio between trusted and raw text.

Every pair of neighbouring words gives one n-gram, the last two letters of the first with the
first two of the second, hashed into a fixed number of buckets. Trusted documents and the raw
corpus each have a multinomial over the buckets; a text's score is the mean log ratio over its
n-grams, so long and short texts compare. The trusted counts start from the raw shares as a
prior: with few trusted texts all ratios shrink to zero instead of punishing what is unseen.

Everything is built-in SQL functions. A text's own rules are higher-order functions over its
words, so no text is spread over rows for them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import read_corpus, text_or_empty

SPACES = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 14
#: Trusted documents used at most; the raw counts always cover every document.
TRUSTED = 20_000
#: N-grams that the raw shares count for in the trusted counts.
PRIOR = 50_000
#: Texts with a lower mean log ratio are rejected.
LEAST_RATIO = -0.2
WINDOW = 5


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """`docs` with _words, _grams and the counts word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words. Later columns build on earlier ones, so that no expression is computed per word anew."""
    text = text_or_empty(text_col)
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.withColumns({"_words": words, "_lines": lines})
    n = F.size("_words")

    def hashed(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    def paired(left: str | Column, right: str, shift: int, how=hashed) -> Column:
        """`how` over each element and the one `shift` places on; the last `shift` have no partner."""
        return F.zip_with(left, F.slice(right, shift + 1, 2**30), how)

    pairs = first.withColumn("_pairs", paired("_words", "_words", 1))
    windows = F.slice(paired(paired("_pairs", "_pairs", 2), "_pairs", 3), 1, F.greatest(n - (WINDOW - 1), F.lit(0)))
    joints = paired("_words", "_words", 1, lambda a, b: F.pmod(F.xxhash64(F.right(a, F.lit(2)), F.left(b, F.lit(2))), F.lit(BUCKETS)).cast("int"))
    second = pairs.withColumns({
        "_windows": windows, "_grams": F.slice(joints, 1, F.greatest(n - 1, F.lit(0))),
        "n_words": n.cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = second.withColumn("_placed", placed)

    def twin(row: Column, j: Column) -> Column:
        return F.get("_placed", j - 1)["h"].eqNullSafe(row["h"]) | F.get("_placed", j + 1)["h"].eqNullSafe(row["h"])

    starts = F.sort_array(F.transform(F.filter("_placed", twin), lambda row: row["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"],
    )
    return third.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_lines", "_pairs", "_windows", "_placed")


def gram_ratios(counted: DataFrame, trusted: Column) -> Column:
    """A constant array with the log ratio of trusted to raw share for every bucket. The counts
    cover all rows; only the table of BUCKETS numbers passes through the driver."""
    grams = counted.select(F.explode("_grams").alias("gram"), trusted.cast("long").alias("t"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("raw"), F.sum("t").alias("good")).collect()
    raws, goods = sum(r.raw for r in counts), sum(r.good for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        ratios[r.gram] = math.log((r.good * raws / r.raw + PRIOR) / (goods + PRIOR))
    return F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")


def apply_quality_rules(docs: DataFrame, text_col: str, trusted: Column) -> DataFrame:
    """`docs` with the counts of `word_counts`, base_failed, mean_log_ratio and kept.

    `trusted` marks the rows whose text is the target; null counts as no. base_failed: fewer than
    10 words, or more than 20 % of them in five-word windows that the text repeats. Other texts
    are kept if their mean log ratio reaches LEAST_RATIO; the same text always gets the same
    verdict. Null and empty texts have no words and fail. Columns of `docs` with a result's name
    are replaced."""
    counted = word_counts(docs, text_col)
    ratios = gram_ratios(counted, F.coalesce(trusted, F.lit(False)))
    total = F.aggregate("_grams", F.lit(0.0), lambda a, gram: a + F.get(ratios, gram))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = counted.withColumns({"base_failed": failed, "mean_log_ratio": total / F.greatest(F.size("_grams"), F.lit(1))})
    # A row number is never negative, but as it is no pure function of the row, a later filter on
    # the verdict stays above this projection; pushed below, it would repeat all the work per word.
    numbered = F.monotonically_increasing_id() >= 0
    verdict = ~F.col("base_failed") & (F.col("mean_log_ratio") >= LEAST_RATIO) & numbered
    return scored.withColumn("kept", verdict).drop("_words", "_grams")


def with_trusted(docs: DataFrame, labels: DataFrame, id_col: str, quality_col: str, most: int = TRUSTED) -> DataFrame:
    """`docs` with `_trusted`, true for at most `most` documents labelled as good, chosen by a
    hash of their ids. The bound keeps the broadcast small; the documents are not shuffled."""
    good = labels.where(F.col(quality_col) == 1).select(F.col(id_col).alias("_good")).where("_good IS NOT NULL").distinct()
    chosen = good.orderBy(F.xxhash64("_good")).limit(most).withColumn("_trusted", F.lit(True))
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_good"), "left").drop("_good")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; the trusted texts are those labelled good."""
    docs = with_trusted(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), read_corpus(spark, tables_dir, "labels"), "doc_id", "quality")
    ruled = apply_quality_rules(docs, "text", F.col("_trusted"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "mean_log_ratio", "kept")
