"""Exact duplicates between an immutable snapshot of texts and a new batch.

A snapshot stores each distinct text once, under its SHA-256 digest, and a static binary-fuse
filter for every bucket of digests: about nine bits a text, no false negatives, one false
positive in 256. A new batch first meets the filters with its digests alone. Only digests that
pass go on to the snapshot's exact entries, where the texts are compared byte for byte; all
others are grouped within the batch. So texts move only where a copy is likely, and copies are
folded before they move.

Lookups are column expressions; only building a filter, of one bucket at a time, runs in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import pin, read_corpus, text_or_empty
from motorledger.sources.tables import new_output_dir, write_parquet

#: Digests a filter holds on average; the number of buckets grows with the snapshot.
BUCKET_SIZE = 20_000
#: Rows of a digest group above total / HOT_SHARE make it hot; there are fewer than HOT_SHARE of them.
HOT_SHARE = 1_000
#: A digest gives three independent 60-bit words to place it by; a filter names the one it was built with.
WORDS = 3


def hex_number(digest: Column, start: int, digits: int) -> Column:
    """Hexadecimal digits of a digest, counted from 1, as a long."""
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("long")


def normal_text(text_col: str) -> Column:
    """The text with each run of white space (space, \\t to \\r) as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]+", " ")


def digest_of(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def filter_shape(n: int, attempt: int) -> tuple[int, int]:
    """(segment length, segments to start from) for n digests; each further attempt gets more room."""
    length = 1 << min(18, max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) * 1.05**attempt
    return length, max(1, -(-int(n * factor) // length) - 2)


def slots(word: np.ndarray, length: int, starts: int) -> np.ndarray:
    """The three slots of each word, one in each of three neighbouring segments."""
    first = (word >> 36) % (starts * length)
    second = (first + length) ^ ((word >> 18) & (length - 1))
    return np.stack([first, second, (first + 2 * length) ^ (word & (length - 1))])


def fuse_filter(words: np.ndarray, prints: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """(word number, segment length, starts, table) of a filter whose three slots XOR to the print of
    every key. `words` has one row per word number; keys must be distinct.

    Keys are peeled in layers: all that own a slot alone leave together, and get their slots'
    values in the opposite order. A placement with an unpeelable core is tried again with another
    word and more room."""
    n, attempt = len(prints), 0
    while True:
        number = attempt % len(words)
        length, starts = filter_shape(n, attempt)
        place, size = slots(words[number], length, starts), (starts + 2) * length
        load = np.bincount(place.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # the XOR of the keys on a slot: the key itself once it is alone
        np.bitwise_xor.at(owner, place.ravel(), np.tile(np.arange(n), 3))
        layers, left = [], n
        free = np.flatnonzero(load == 1)
        while len(free):
            keys, at = np.unique(owner[free], return_index=True)
            layers.append((keys, free[at]))
            left -= len(keys)
            touched = place[:, keys].ravel()
            np.subtract.at(load, touched, 1)
            np.bitwise_xor.at(owner, touched, np.tile(keys, 3))
            touched = np.unique(touched)
            free = touched[load[touched] == 1]
        if not left:
            break
        attempt += 1
    table = np.zeros(size, np.uint8)
    for keys, own in reversed(layers):
        a, b, c = place[:, keys]
        table[own] = prints[keys] ^ table[a] ^ table[b] ^ table[c]  # its own slot still holds zero
    return number, length, starts, table


def build_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket: (bucket, word, length, starts, slots), from a column of distinct digests."""
    keys = digests.select(
        bucket_of(F.col("digest"), buckets).alias("bucket"), print_of(F.col("digest")).alias("print"),
        *(hex_number(F.col("digest"), 1 + 15 * i, 15).alias(f"w{i}") for i in range(WORDS)),
    )

    def build(group: pd.DataFrame) -> pd.DataFrame:
        words = group[[f"w{i}" for i in range(WORDS)]].to_numpy(np.int64).T
        number, length, starts, table = fuse_filter(words, group["print"].to_numpy(np.uint8))
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "word": number, "length": length, "starts": starts, "slots": [table.view(np.int8)]})

    return keys.groupBy("bucket").applyInPandas(build, "bucket long, word int, length long, starts long, slots array<tinyint>")


def print_of(digest: Column) -> Column:
    return hex_number(digest, 46, 2)


def bucket_of(digest: Column, buckets: int) -> Column:
    return hex_number(digest, 48, 14) % buckets


def may_hold() -> Column:
    """Whether the filter on a row may hold the row's digest."""
    digest, length = F.col("digest"), F.col("length")
    word = F.element_at(F.array(*(hex_number(digest, 1 + 15 * i, 15) for i in range(WORDS))), F.col("word") + 1)
    first = F.shiftright(word, 36) % (F.col("starts") * length)
    second = (first + length).bitwiseXOR(F.shiftright(word, 18).bitwiseAND(length - 1))
    third = (first + 2 * length).bitwiseXOR(word.bitwiseAND(length - 1))
    a, b, c = (F.get("slots", at.cast("int")) for at in (first, second, third))
    return a.bitwiseXOR(b).bitwiseXOR(c).cast("int").bitwiseAND(F.lit(255)) == print_of(digest)


@dataclass(frozen=True)
class Snapshot:
    """Distinct stored texts (digest, text, first_id, copies) and the filters over them; never changed."""

    entries: DataFrame
    filters: DataFrame
    buckets: int


def distinct_texts(rows: DataFrame) -> DataFrame:
    """(digest, text, first_id, copies) for every distinct normal text of `rows`, which has _id and _text.
    Whole texts are the grouping key: that compares them byte for byte and folds copies before they move."""
    texts = rows.select("_id", normal_text("_text").alias("text")).withColumn("digest", digest_of(F.col("text")))
    return texts.groupBy("digest", "text").agg(F.min("_id").alias("first_id"), F.count("*").alias("copies"))


def one_per_digest(texts: DataFrame) -> DataFrame:
    """`texts` as it is, or an error if two different texts share a digest."""
    if texts.count() != texts.select("digest").distinct().count():
        raise ValueError("two different texts share a digest")
    return texts


def take_snapshot(docs: DataFrame, id_col: str, text_col: str) -> Snapshot:
    """Stores the distinct texts of `docs` in the shared checkpoint folder, with filters over them."""
    spark, named = docs.sparkSession, docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    entries = one_per_digest(write_parquet(distinct_texts(named), new_output_dir(spark, "text-snapshot")))
    buckets = entries.count() // BUCKET_SIZE + 1
    filters = write_parquet(build_filters(entries.select("digest"), buckets), new_output_dir(spark, "snapshot-filters"))
    return Snapshot(entries, filters, buckets)


def passed_digests(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of `digests` that the snapshot's filters let through."""
    placed = digests.withColumn("bucket", bucket_of(F.col("digest"), snapshot.buckets))
    return placed.join(snapshot.filters, "bucket").where(may_hold()).select(*digests.columns)


def texts_among(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The rows of `texts` whose digest starts like one of `digests`: a short key, cheap to send around."""
    start = hex_number(F.col("digest"), 1, 15)
    return texts.withColumn("_start", start).join(digests.select(start.alias("_start")).distinct(), "_start", "left_semi").drop("_start")


def match_batch(docs: DataFrame, id_col: str, text_col: str, snapshot: Snapshot) -> DataFrame:
    """The distinct texts of a new batch as (digest, first_id, copies, known_id, known_copies); the last
    two describe the equal text of the snapshot and are null for texts new to it."""
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    digests = named.select("_id", digest_of(normal_text("_text")).alias("digest"))
    batch = pin(digests.groupBy("digest").agg(F.min("_id").alias("first_id"), F.count("*").alias("copies")))
    passed = pin(passed_digests(batch.select("digest"), snapshot))

    likely = batch.where("copies > 1").select("digest").union(passed)
    rows = named.withColumn("digest", digest_of(normal_text("_text")))
    texts = distinct_texts(texts_among(rows, likely)).select("digest", "text")
    stored = texts_among(snapshot.entries, passed).select("digest", F.col("text").alias("_stored"), F.col("first_id").alias("known_id"), F.col("copies").alias("known_copies"))
    same = F.when(F.col("_stored").isNull() | (F.col("_stored") == F.col("text")), True).otherwise(F.raise_error(F.lit("two different texts share a digest")))
    checked = one_per_digest(pin(texts.join(stored, "digest", "left").where(same).select("digest", "known_id", "known_copies")))
    return batch.join(checked.where("known_copies IS NOT NULL"), "digest", "left")


def join_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """`rows` joined with their digest's row of `groups`, which counts its `copies`. Digests with more
    than a thousandth of all rows are fewer than a thousand: they are broadcast, so that no task
    gets all rows of one."""
    hot, found = F.col("copies") > total // HOT_SHARE, [c for c in groups.columns if c != "digest"]
    common = F.broadcast(groups.where(hot).withColumnRenamed("digest", "_hot"))
    spread = rows.join(common, F.col("digest") == F.col("_hot")).drop("_hot")
    rest = rows.join(common.select("_hot"), F.col("digest") == F.col("_hot"), "left_anti").join(groups.where(~hot), "digest")
    return spread.unionByName(rest.select("digest", *[c for c in rows.columns if c != "digest"], *found))


def find_copies(docs: DataFrame, id_col: str, text_col: str, is_new: Column) -> DataFrame:
    """One row per row of `docs`: its id, keep_id, group_size, kept and text_sha256.

    Rows where `is_new` is not true form the snapshot, the others are matched against it as a
    batch. Texts are equal if they are the same once each run of white space is one space; null
    counts as empty. keep_id is the smallest id of the group, null only if none of its rows has
    one; kept tells whether that is the row's own id, so repeated rows of one id stay together.
    An empty table gives an empty result. Other columns of `docs` are not looked at."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.coalesce(is_new, F.lit(False)).alias("_new"))
    snapshot = take_snapshot(rows.where("NOT _new"), "_id", "_text")
    batch = pin(match_batch(rows.where("_new"), "_id", "_text", snapshot))
    met = batch.select("digest", F.least("first_id", "known_id").alias("keep_id"), (F.col("copies") + F.coalesce("known_copies", F.lit(0))).alias("copies"))
    alone = snapshot.entries.join(batch.where("known_copies IS NOT NULL"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"), "copies")
    groups = pin(met.unionByName(alone))
    total = groups.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    marked = join_groups(rows.select("_id", digest_of(normal_text("_text")).alias("digest")), groups, total)
    return marked.select(
        F.col("_id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents. The lower half of the range of ids is the snapshot, the
    upper half the batch that arrived later."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return find_copies(docs, "doc_id", "text", F.col("doc_id") > ((low or 0) + (high or 0)) // 2)
