"""Helpers for tables of vectors: ``vec_id`` and ``vector``, an array of numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null vector."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """``(vector, ids, key)``: every different vector with the smallest ``ids`` ids that have it, and its hash.

    Copies of a vector are equally near to everything, so a search for the k nearest needs no
    more than the k smallest of their ids, and one more if a query may find itself.
    """
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = vectors.select("vec_id", "vector").dropna().distinct().withColumn("copy", copy).where(F.col("copy") <= ids)
    return first.groupBy("vector").agg(F.collect_list("vec_id").alias("ids"), F.xxhash64("vector").alias("key"))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles, short ones filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_ids(queries: np.ndarray, ids: pd.Series, asked: np.ndarray, near: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best ids for each query, as ``query_id, vec_id, score``, from scored pairs.

    Pair ``i`` is the query at place ``asked[i]`` and the vector at place ``near[i]``, which
    stands for all its ``ids``. A query does not find itself; ties go to the smaller id.
    """
    copies = ids.str.len().to_numpy(np.int64)[near]
    held = np.concatenate(ids.iloc[near].to_list()) if len(near) else np.zeros(0, np.int64)
    found = pd.DataFrame({"query_id": np.repeat(queries[asked], copies), "vec_id": held, "score": np.repeat(scores, copies)})
    found = found[found["vec_id"] != found["query_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)
