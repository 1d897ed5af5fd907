"""Approximate nearest neighbours by cosine, from one vantage-point tree per shard of the vectors.

On vectors of length one, the largest cosine is the least distance. A tree parts its vectors
by their distance to a vantage point. By the triangle inequality a part can be left out if a
query's distance to the vantage point lies further from those of the part than the query's
worst neighbour so far. A relaxed search leaves out parts that lie ``relax`` times less far,
which is quicker and may miss a neighbour; at 1 the search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import durable
from cirrus.llm.vectors import as_matrix, best_ids, distinct_vectors, is_finite

#: Vectors of a tree, and queries that search it at a time.
SHARD_ROWS = 10_000
QUERY_ROWS = 10_000
LEAF_ROWS = 128
#: How much sooner than the triangle inequality allows a part is left out. Vectors of many
#: dimensions lie about equally far apart and bear more than those of few.
RELAX = 2.0
#: Vectors tried as vantage point of a part; the one with the most varied distances is taken.
TRIED = 8


@dataclass
class Node:
    """Rows of a part, or its two halves, each with its least and greatest distance to the vantage point."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    halves: tuple[tuple[Node, float, float], ...] = ()


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between rows of length one."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def build(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Vantage-point tree over rows of length one."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    tried = vectors[rows[:: -(-len(rows) // TRIED)]]
    distances = _distances(vectors[rows], tried)
    best = distances.std(axis=0).argmax()
    own = distances[:, best]
    order = np.argsort(own, kind="stable")
    halves = []
    for half in np.array_split(order, 2):
        halves.append((build(vectors, rows[half]), own[half[0]], own[half[-1]]))
    return Node(rows, tried[best : best + 1], tuple(halves))


class Search:
    """The ``k`` nearest rows of a tree for each of many queries, all searched at once."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.vectors, self.queries, self.relax = vectors, queries, relax
        self.found = np.full((len(queries), k), -1)
        self.far = np.full((len(queries), k), np.inf)

    def visit(self, node: Node, asked: np.ndarray) -> None:
        """Look for neighbours of the queries ``asked`` among the rows of ``node``."""
        if not len(asked):
            return
        if not node.halves:
            self._compare(node.rows, asked)
            return
        own = _distances(self.queries[asked], node.vantage)[:, 0]
        gaps = np.stack([np.maximum(np.maximum(least - own, own - most), 0) for _, least, most in node.halves])
        nearer = gaps.argmin(axis=0)
        for half, (child, _, _) in enumerate(node.halves):
            self.visit(child, asked[nearer == half])
        for half, (child, _, _) in enumerate(node.halves):
            # The small allowance keeps rounding errors from hiding a neighbour.
            open_ = (nearer != half) & (gaps[half] * self.relax <= self.far[asked].max(axis=1) + 1e-7)
            self.visit(child, asked[open_])

    def _compare(self, rows: np.ndarray, asked: np.ndarray) -> None:
        # Of equally near rows the first one counts as nearer, by less than distances can be told apart.
        distances = _distances(self.queries[asked], self.vectors[rows]) ** 2 + rows * (1e-12 / len(self.vectors))
        far = np.hstack([self.far[asked] ** 2, distances])
        ids = np.hstack([self.found[asked], np.broadcast_to(rows, distances.shape)])
        best = np.argpartition(far, self.far.shape[1] - 1, axis=1)[:, : self.far.shape[1]]
        self.far[asked] = np.sqrt(np.take_along_axis(far, best, axis=1))
        self.found[asked] = np.take_along_axis(ids, best, axis=1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row with the other's, the same for equal rows wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a**2).sum(axis=1)) * np.sqrt((b**2).sum(axis=1)))


def _of_length_one(rows: np.ndarray) -> np.ndarray:
    # Scaling by the greatest component first keeps the squares of tiny and huge ones in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _neighbours(queries: pd.DataFrame, shard: pd.DataFrame, width: int, k: int, relax: float) -> pd.DataFrame:
    """The ``k`` nearest vectors of a shard for each query, as ``query_id, vec_id, score``."""
    shard = shard.assign(first=shard["ids"].map(min)).sort_values("first", ignore_index=True)
    rows, asked = as_matrix(shard["vector"], width), as_matrix(queries["asked"], width)
    search = Search(_of_length_one(rows), _of_length_one(asked), k + 1, relax)
    search.visit(build(search.vectors), np.arange(len(asked)))
    place, column = np.nonzero(search.found >= 0)
    near = search.found[place, column]
    return best_ids(queries["query_id"].to_numpy(), shard["ids"], place, near, _cosines(asked[place], rows[near]), k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors found nearest to each query, by cosine.

    Both inputs hold ``vec_id`` and ``vector``. A query never finds its own id; equal cosines
    go to the smaller id, and fewer than ``k`` candidates are all returned. Short vectors are
    compared as if zeros followed. Null, zero and non-finite vectors take no part, nor do
    rows without an id; repeated rows count once. Every vector lies in the tree of one shard,
    every query searches all of them, and the best of all shards are merged.
    """
    def usable(table: DataFrame) -> DataFrame:
        known = table.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
        return known.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).dropna().distinct()

    known = durable(distinct_vectors(usable(vectors), k + 1))
    asked = durable(usable(queries).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")))
    rows, width = known.agg(F.count("*"), F.max(F.size("vector"))).first()
    queried, longest = asked.agg(F.count("*"), F.max(F.size("asked"))).first()
    shards, parts, width = -(-rows // SHARD_ROWS) or 1, -(-queried // QUERY_ROWS) or 1, max(width or 0, longest or 0)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    trees = known.select(dealt("key", shards).alias("shard"), every(parts).alias("part"), "vector", "ids")
    asked = asked.select(every(shards).alias("shard"), dealt("query_id", parts).alias("part"), "query_id", "asked")

    def solve(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _neighbours(queries, shard, width, k, relax)

    local = asked.groupBy("shard", "part").cogroup(trees.groupBy("shard", "part")).applyInPandas(solve, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
