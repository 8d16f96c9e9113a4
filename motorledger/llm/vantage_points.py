"""Nearest neighbours by inner product, with a vantage-point tree per shard of the vectors.

Every vector goes to one shard by a hash of its id; shards have a bounded size, and their
number grows with the table. Each shard meets the queries in blocks of bounded size, so no
task holds more than one shard and one block. A last coordinate that lifts all vectors to the
same length turns the largest inner product into the smallest Euclidean distance, where the
triangle inequality rules out subtrees. `slack` scales the search radius for that test: one
restores exact search, smaller values skip more. Scores are inner products in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorledger.llm.common import pin, read_corpus

SHARD, BLOCK, LEAF = 20_000, 4_000, 512


class VantagePointTree:
    """A tree over the rows of `vectors`; rows should come sorted by id, which breaks ties."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.vectors, self.top, self._leaf = vectors, float(squares.max()), leaf
        self._lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.top - squares, 0))])
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self._leaf:
            return rows
        centre = self._lifted[rows[len(rows) // 2]]
        away = np.linalg.norm(self._lifted[rows] - centre, axis=1)
        radius = float(np.median(away))
        inner, outer = rows[away <= radius], rows[away > radius]
        if not len(outer):  # all at one distance, as copies are: cut by position
            half = len(rows) // 2
            return centre, math.inf, self._build(rows[:half]), self._build(rows[half:])
        return centre, radius, self._build(inner), self._build(outer)


class Search:
    """The k best rows of one tree for each query; `own` is the row that is the query itself, or -1."""

    def __init__(self, tree: VantagePointTree, queries: np.ndarray, own: np.ndarray, k: int, slack: float):
        self._tree, self._queries, self._own, self._slack = tree, queries, own, slack
        self._squares = np.einsum("ij,ij->i", queries, queries)
        self.rows = np.full((len(queries), k), len(tree.vectors))
        self.scores = np.full((len(queries), k), -np.inf)
        self._visit(tree.root, np.arange(len(queries)))

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, active)
            return
        centre, radius, inner, outer = node
        if radius == math.inf:
            self._visit(inner, active)
            self._visit(outer, active)
            return
        gap = self._squares[active] + self._tree.top - 2 * self._queries[active] @ centre[:-1]
        away = np.sqrt(np.maximum(gap, 0))
        inside = away <= radius
        for first, second, mine, sign in ((inner, outer, inside, -1), (outer, inner, ~inside, 1)):
            here, margin = active[mine], sign * (away[mine] - radius)
            self._visit(first, here)
            self._visit(second, here[margin <= self._slack * self._reach(here)])

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance to the worst row kept so far."""
        return np.sqrt(np.maximum(self._squares[active] + self._tree.top - 2 * self.scores[active, -1], 0))

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = np.round(self._queries[active] @ self._tree.vectors[rows].T, 12)  # copies tie exactly
        scores[rows[None, :] == self._own[active][:, None]] = -np.inf
        better = (scores >= self.scores[active, -1:]).any(axis=1)
        active, scores = active[better], scores[better]
        scores = np.concatenate([self.scores[active], scores], axis=1)
        rows = np.concatenate([self.rows[active], np.broadcast_to(rows, (len(active), len(rows)))], axis=1)
        order = np.lexsort((rows, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[active], self.rows[active] = np.take_along_axis(scores, order, 1), np.take_along_axis(rows, order, 1)


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 20, slack: float = 0.5) -> DataFrame:
    """For each query the k vectors with the largest inner products: query_id, rank, vec_id, score.

    Both tables have the id and the vector; a query never finds the row with its own id. Ties go
    to the smaller id. Rows without an id or a usable vector take no part; repeated rows count
    once, and one id with several vectors keeps the one that sorts first. Queries with fewer than
    k candidates get all of them; an empty table gives an empty result."""
    def sides(df: DataFrame) -> DataFrame:
        kept = df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
        return kept.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector"))

    points, asked = pin(sides(vectors)), pin(sides(queries))
    shards, blocks = math.ceil(points.count() / SHARD) or 1, math.ceil(asked.count() / BLOCK) or 1

    def place(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own), every)

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = points.sort_values("id")
        ids, x, q = points["id"].to_numpy(), np.stack(points["vector"]), np.stack(asked["vector"])
        query_ids = asked["id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        found = Search(VantagePointTree(x), q, np.where(ids[at] == query_ids, at, -1), k, slack)
        hit, place_ = np.nonzero(found.scores > -np.inf)
        rows = found.rows[hit, place_]
        return pd.DataFrame({"query_id": query_ids[hit], "vec_id": ids[rows], "score": (x[rows] * q[hit]).sum(axis=1)})

    left = place(points, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = place(asked, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_corpus(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding")
