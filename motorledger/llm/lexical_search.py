"""Ranked lexical search of many queries at once, sharing the work that they have in common.

Terms that occur in exactly the same queries, equally often, form one term set. A document's
scores for a set's terms are summed once, into a partial accumulator. Each query is a path
through its sets, those of most queries first; paths with the same start share those nodes, so
a sum that several queries need is made once and handed on along the tree.

Documents are split into terms once and stored as postings of the queries' terms. Document
frequencies come from these, and a second pass over them scores all queries and keeps each
task's best. Queries are worked off in blocks of bounded size; documents are never bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from motorledger.llm.common import read_corpus, text_or_empty
from motorledger.sources.tables import new_output_dir, write_parquet

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
POSTINGS = "struct<n_terms:long,terms:array<int>,times:array<int>>"
#: Queries are taken in blocks of so many terms, repeats included, or of one longer query.
BLOCK_TERMS = 20_000
#: Documents whose accumulators a task holds at a time.
DOCUMENTS = 256
NO_ID = 2**63 - 1


def split_terms(text: str) -> list[bytes]:
    """The terms of a text: maximal runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


class SharedPlan:
    """Term sets of a block of queries, and the tree of sums that gives every query's score.

    `number` numbers the distinct terms and `set_of` gives each one's set. Level k of the tree
    holds (parents, sets, times): a node's sum is its parent's plus `times` the set's accumulator.
    Nodes are numbered from 1, level by level; node 0 is the empty sum. `ends` has each query's node."""

    def __init__(self, queries: list[list[bytes]]):
        counts = [Counter(terms) for terms in queries]
        found: dict[bytes, list[tuple[int, int]]] = {}
        for q, terms in enumerate(counts):
            for term, times in terms.items():
                found.setdefault(term, []).append((q, times))
        self.number = {term: i for i, term in enumerate(found)}
        sets: dict[tuple, int] = {}
        self.set_of = np.array([sets.setdefault(tuple(places), len(sets)) for places in found.values()], np.int64)
        self.n_sets = len(sets)

        paths: list[list[tuple[int, int]]] = [[] for _ in queries]
        for places in sorted(sets, key=lambda p: (-len(p), sets[p])):
            for q, times in places:
                paths[q].append((sets[places], times))
        self.n_nodes, level, self.levels = 1, [0] * len(queries), []
        for depth in range(max(map(len, paths), default=0)):
            made: dict[tuple[int, int, int], int] = {}
            for q, path in enumerate(paths):
                if depth < len(path):
                    level[q] = made.setdefault((level[q], *path[depth]), self.n_nodes + len(made))
            self.n_nodes += len(made)
            self.levels.append(tuple(np.array(list(made), np.int64).T))
        self.ends = np.array(level, np.int64)

    def scores(self, terms: np.ndarray, places: np.ndarray, gains: np.ndarray, n: int) -> np.ndarray:
        """Scores of all queries (rows) for n documents, from gains of single terms in documents `places`."""
        partial = np.zeros((self.n_sets, n), np.int64)
        np.add.at(partial, (self.set_of[terms], places), gains)
        sums, at = np.zeros((self.n_nodes, n), np.int64), 1
        for parents, sets, times in self.levels:
            sums[at:at + len(sets)] = sums[parents] + partial[sets] * times[:, None]
            at += len(sets)
        return sums[self.ends]


def postings(text: Column, number: dict[bytes, int]) -> Column:
    """How many terms each text has, and which of the numbered ones how often."""

    @F.arrow_udf(POSTINGS)
    def count(texts: pa.Array) -> pa.Array:
        sizes, terms, times, ends = [], [], [], [0]
        for text in texts.to_pylist():
            words = split_terms(text)
            found = Counter(map(number.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            terms += found
            times += found.values()
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(np.array(ends, np.int32), pa.array(v, pa.int32())) for v in (terms, times)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n_terms", "terms", "times"])

    return count(text)


def best_first(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` highest scores of each row with their ids, equal scores by ascending id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :top]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def rank_block(stored: DataFrame, plan: SharedPlan, items: list[Row], top: int) -> DataFrame:
    """(_item, _id, score) with at least the `top` best documents of every query of a block."""
    totals = stored.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0], totals[1] or 1
    holding = np.zeros(len(plan.number), np.int64)
    for term, documents in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holding[term] = documents
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, who = np.zeros((len(items), 0), np.int64), np.zeros((len(items), 0), np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                ids, sizes, terms, times = batch.slice(at, DOCUMENTS).columns
                places = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = 25 + 75 * sizes.to_numpy() * n_docs // n_terms
                gains = weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[places]))
                scores = plan.scores(terms, places, gains, len(ids))
                names = np.broadcast_to(ids.to_numpy(), scores.shape)
                best, who = best_first(np.hstack([best, scores]), np.hstack([who, names]), top)
        item, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(who[item, place]), pa.array(best[item, place])], ["_item", "_id", "score"])

    return stored.select("_id", "n_terms", "terms", "times").mapInArrow(rank, "_item long, _id long, score long")


def query_blocks(items: DataFrame, text_col: str, size: int) -> Iterator[tuple[list[Row], list[list[bytes]]]]:
    """The rows of `items` with their terms, in blocks of about `size` terms."""
    rows, queries, held = [], [], 0
    for row in items.toLocalIterator():
        terms = split_terms(row[text_col] or "")
        if rows and held + len(terms) > size:
            yield rows, queries
            rows, queries, held = [], [], 0
        rows.append(row)
        queries.append(terms)
        held += len(terms)
    if rows:
        yield rows, queries


def search(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text: str, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents of each row of `items` with a score above 0.

    A term's weight falls with the documents that hold it; its gain saturates with its occurrences
    and falls with the document's length (BM25 in whole numbers). Null texts have no terms. Ids of
    documents must be whole numbers; a row without one comes last among equal scores. Repeated
    rows of `items` are ranked one by one, and repeated documents each take a rank."""
    spark, ranked = docs.sparkSession, []
    kind = items.schema[item_col].dataType.simpleString()
    schema = f"item_id {kind}, _item long"
    for rows, queries in query_blocks(items.select(item_col, item_text), item_text, block_terms):
        plan = SharedPlan(queries)
        counted = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), postings(text_or_empty(text_col), plan.number).alias("_p"))
        stored = write_parquet(counted.select("_id", "_p.*"), new_output_dir(spark, "postings"))
        order = Window.partitionBy("_item").orderBy(F.desc("score"), "_id")
        best = rank_block(stored, plan, rows, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(row[item_col], i) for i, row in enumerate(rows)], schema)
        ranked.append(best.join(F.broadcast(names), "_item").select("item_id", "rank", F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    if not ranked:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: passages that may have leaked into the corpus."""
    docs, items = (read_corpus(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search(docs, "doc_id", "text", items, "item_id", "text")
