"""Exact top-k search by inner product, as a join of queries with the groups of data they need.

Vectors form a Voronoi diagram: each belongs to the group of its nearest pivot. A group is
summed up by its pivot and the distance of its farthest vector, from which follows the
greatest score that any of its vectors can have with a query. A query is first compared with
its most promising group. It is then sent only to groups that can still beat its ``k``-th
best score. Vectors stay where they are, in blocks of bounded size, and the best candidates
of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import durable, sample_by_hash
from cirrus.llm.vectors import as_matrix, best_ids, distinct_vectors, is_finite

#: Groups of data. More of them bound scores more tightly, but each query is sent to more groups.
PIVOTS = 64
#: Vectors of a group that lie in one block, and queries that a block is compared with in one
#: task. Only for more queries than these are vectors copied.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 10_000
QUERIES_AT_ONCE = 64
MAX_EXACT = float(1 << 53)
#: Score that any vector reaches.
LEAST = -(1 << 63)
FOUND = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down, as an array of longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    most = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * max(a.shape[1], 1)
    if most < MAX_EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(queries: pd.DataFrame, data: pd.DataFrame, width: int, k: int):
    """The ``k`` best ids of a block for each query that reach its ``needed`` score, as frames of ``query_id, vec_id, score``."""
    rows, asked = as_matrix(data["vector"], width), as_matrix(queries["asked"], width)
    needed, names = queries["needed"].to_numpy(), queries["query_id"].to_numpy()
    for i in range(0, len(asked), QUERIES_AT_ONCE):
        scores = _products(asked[i : i + QUERIES_AT_ONCE], rows)
        least = needed[i : i + QUERIES_AT_ONCE]
        if len(rows) > k + 1:
            # One of the k + 1 best vectors may stand only for the query itself.
            least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
        place, near = np.nonzero(scores >= least[:, None])
        yield best_ids(names[i : i + QUERIES_AT_ONCE], data["ids"], place, near, scores[place, near], k)


def _compare(asked: DataFrame, placed: DataFrame, sizes: dict[int, int], width: int, k: int) -> DataFrame:
    """Best ids for each query in every group that it is sent to, from ``(query_id, asked, needed, group)``."""
    sent = {r["group"]: r["count"] for r in asked.groupBy("group").count().collect()}
    layout = placed.sparkSession.createDataFrame(
        [(g, -(-sizes[g] // BLOCK_ROWS), -(-n // BLOCK_QUERIES)) for g, n in sent.items()], "group int, blocks int, shares int"
    )

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    # The layout has one row per group, at most as many as there are pivots.
    data = placed.join(F.broadcast(layout), "group").select(
        "group", F.pmod("key", "blocks").cast("int").alias("block"), every("shares").alias("share"), "vector", "ids"
    )
    split = asked.join(F.broadcast(layout), "group").select(
        "group", every("blocks").alias("block"), F.pmod(F.xxhash64("query_id"), "shares").cast("int").alias("share"), "asked", "needed", "query_id"
    )

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = list(_best(queries, data, width, k)) if len(data) and len(queries) else []
        return pd.concat(found)[["query_id", "vec_id", "score"]] if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["group", "block", "share"]
    return split.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(solve, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product for each query.

    Both inputs hold ``vec_id`` and ``vector``, an array of longs. A query never finds its
    own id; ties go to the smaller id. Fewer than ``k`` candidates are all returned. Vectors
    of different lengths are compared as if zeros followed the shorter. Repeated rows count
    once, and rows with a null id or vector take no part.
    """
    known = durable(distinct_vectors(vectors, k + 1))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")).dropna().distinct()
    centres = [r["vector"] for r in sample_by_hash(known, "key", pivots).select("vector").limit(pivots).collect()]
    if not centres:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(x.agg(F.max(F.size(c))).first()[0] or 0 for x, c in ((known, "vector"), (asked, "asked")))
    pivot = as_matrix(pd.Series(centres, dtype=object), width)

    @F.pandas_udf("group int, far double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        rows = as_matrix(vectors, width)
        far = np.stack([((rows - p) ** 2).sum(axis=1) for p in pivot], axis=1)
        return pd.DataFrame({"group": far.argmin(axis=1).astype(np.int32), "far": np.sqrt(far.min(axis=1))})

    placed = durable(known.withColumn("at", nearest("vector")).select("vector", "ids", "key", "at.group", "at.far"))
    sizes, reach = {}, np.full(len(pivot), -np.inf)
    for row in placed.groupBy("group").agg(F.count("*").alias("rows"), F.max("far").alias("reach")).collect():
        sizes[row["group"]], reach[row["group"]] = row["rows"], row["reach"]

    def most(asked: pd.Series) -> np.ndarray:
        """Greatest score that each query can have with a vector of each group, rounded up."""
        rows = as_matrix(asked, width)
        middle, slack = rows @ pivot.T, np.sqrt((rows**2).sum(axis=1))[:, None] * np.maximum(reach, 0)
        return np.where(reach >= 0, middle + slack + 1e-6 * (1 + np.abs(middle) + slack), -np.inf)

    @F.pandas_udf("int")
    def likeliest(asked: pd.Series) -> pd.Series:
        middle = np.where(reach >= 0, as_matrix(asked, width) @ pivot.T, -np.inf)
        return pd.Series(middle.argmax(axis=1).astype(np.int32))

    @F.pandas_udf("array<int>")
    def others(asked: pd.Series, first: pd.Series, needed: pd.Series) -> pd.Series:
        can_beat = (most(asked) >= needed.to_numpy(np.float64)[:, None]) & (reach >= 0)
        can_beat[np.arange(len(first)), first] = False
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in can_beat], dtype=object)

    asked = durable(asked.select("query_id", "asked", F.lit(LEAST).alias("needed"), likeliest("asked").alias("group")))
    first = durable(_ranked(_compare(asked, placed, sizes, width, k), k))
    reached = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))
    asked = asked.join(reached, "query_id", "left").withColumn("needed", F.coalesce("reached", "needed"))
    more = asked.select("query_id", "asked", "needed", F.explode(others("asked", "group", "needed")).alias("group"))
    found = first.drop("rank").unionByName(_compare(durable(more), placed, sizes, width, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with components scaled to whole numbers, without null or non-finite vectors."""
    return vectors.where(is_finite(F.col(column))).select("vec_id", quantized(F.col(column), scale).alias("vector"))
