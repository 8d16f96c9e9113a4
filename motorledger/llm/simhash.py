"""Near-duplicate documents by SimHash fingerprints and anchor points of a covering code.

Two fingerprints of 64 bits that differ in at most two bits agree, up to one bit, in at least
one of two 31-bit halves. The words of the Hamming code of length 31 are anchors: each half
lies within one bit of exactly one of them (covering radius 1). So when every fingerprint is
sent to all anchors within two bits (radius plus threshold), it meets each close fingerprint
at the anchor nearest to that one, and only there are pairs compared, on all 64 bits.

Equal fingerprints are folded first. A distinct fingerprint has at most 2,080 others within
two bits, so links grow with the documents and never with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import pin, read_corpus, text_or_empty
from motorledger.sources.tables import new_output_dir, write_parquet

HALF_BITS = 31
MAX_DISTANCE = 2


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of word shingles as a signed 64-bit number; a bit is set where more than half of
    the shingle hashes (XXH64, seed 42) have it. A text without words has fingerprint zero."""
    words = text.encode("utf-8", "replace").lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest, spans = xxhash.xxh64_intdigest, zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_535):
        block = hashes[at:at + 65_535].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(block, axis=1), axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column; null texts count as empty."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def anchors(half: Column) -> tuple[Column, Column]:
    """The nearest code word of a 31-bit number, and the array of all code words within two bits.

    Bit positions count from 1; the syndrome, the XOR of the positions of set bits, is zero for
    code words and else names the single bit to flip. Two flips reach a code word where the
    positions' XOR is the syndrome: 15 pairs."""
    parities = [F.bit_count(half.bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1)))) % 2 for j in range(5)]
    syndrome = sum((p * (1 << j) for j, p in enumerate(parities)), F.lit(0)).cast("int")
    flip = [0] + [1 << (s - 1) for s in range(1, 32)]
    masks = [[flip[s], *(flip[a] | flip[a ^ s] for a in range(1, 32) if a < a ^ s)] if s else [0] for s in range(32)]
    near = F.array(*(F.array(*(F.lit(m).cast("long") for m in row)) for row in masks))[syndrome]
    return half.bitwiseXOR(near[0]), F.transform(near, lambda m: half.bitwiseXOR(m))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) with a < b between distinct fingerprints that differ in one or two bits.
    `prints` has one column, fp, without repeats."""
    sides = []
    for number, shift in enumerate((0, 32)):
        half = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << HALF_BITS) - 1))
        nearest, reached = anchors(half)
        sides.append(F.struct(F.lit(number).alias("side"), nearest.alias("home"), reached.alias("reached")))
    placed = prints.select("fp", F.explode(F.array(*sides)).alias("s")).select("fp", "s.*")
    homes = placed.select(F.col("fp").alias("a"), "side", F.col("home").alias("anchor"))
    guests = placed.select(F.col("fp").alias("b"), "side", F.explode("reached").alias("anchor"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    return homes.join(guests, ["side", "anchor"]).where(near).select("a", "b").distinct()


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(fp, label): for every linked node the least label of its connected component.

    `nodes` has fp and a sortable `label` struct that ends with the node's own fp. Labels travel
    along links by minimum, then jump to their own node's label, so rounds grow with the
    logarithm of a component's length. Each round is stored in the shared checkpoint folder."""
    both = pin(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = pin(nodes.join(both.select(F.col("a").alias("fp")).distinct(), "fp"))
    while True:
        heard = both.join(labels.withColumnRenamed("fp", "b"), "b").groupBy(F.col("a").alias("fp")).agg(F.min("label").alias("heard"))
        best = labels.join(heard, "fp").select("fp", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        jump = best.select(F.col("fp").alias("_to"), F.col("label").alias("_next"))
        moved = pin(best.join(jump, F.col("label.fp") == F.col("_to")).select("fp", F.col("_next").alias("label"), (F.col("_next") != F.col("old")).alias("moved")))
        labels = moved.select("fp", "label")
        if moved.where("moved").isEmpty():
            return labels


def group_labels(printed: DataFrame, order: list[str]) -> DataFrame:
    """(fp, label) for every distinct fingerprint of `printed`; label is the least struct of the
    `order` columns (nulls last) and fp over the fingerprint's whole component."""
    keys = [k for c in order for k in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    nodes = pin(printed.groupBy("fp").agg(F.min(F.struct(*keys, "fp")).alias("label")))
    linked = component_labels(nodes, close_pairs(nodes.select("fp")))
    changed = linked.select("fp", F.col("label").alias("_least"))
    return nodes.join(changed, "fp", "left").select("fp", F.coalesce("_least", "label").alias("label"))


def fingerprint_components(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """One row per row of `docs`: its id, fingerprint (16 hexadecimal digits) and component_id.

    Documents link when their fingerprints differ in at most two bits; component_id is the
    smallest id reachable over links. Null and empty texts have fingerprint zero and link like
    any other. Rows without an id keep a null id and take their component's smallest known one."""
    printed = pin(docs.select(F.col(id_col).alias("_id"), simhash(text_or_empty(text_col), shingle).alias("fp")))
    labels = group_labels(printed, ["_id"]).select("fp", F.col("label._id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return printed.join(labels, "fp").select(F.col("_id").alias(id_col), digits, "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each component the row with the smallest id
    stays (rows without an id last, repeated ids by storage order). Columns stay as they are."""
    spark, columns = docs.sparkSession, docs.columns
    numbered = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_doc"), simhash(text_or_empty(text_col), shingle).alias("fp"),
        F.monotonically_increasing_id().alias("_row"),
    )
    stored = write_parquet(numbered, new_output_dir(spark, "near-duplicates"))
    printed = stored.select(F.col(f"_doc.`{id_col}`").alias("_id"), "_row", "fp")
    kept = group_labels(printed, ["_id", "_row"]).select(F.col("label._row").alias("_row")).distinct()
    return stored.join(kept, "_row", "left_semi").select("_doc.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents over three-word shingles, and their near-duplicate groups."""
    return fingerprint_components(read_corpus(spark, tables_dir, "documents"), "doc_id", "text", shingle=3)
