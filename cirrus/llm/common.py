"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.session import checkpoint_root, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table (a file or a folder of files) of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def durable(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later stages read the written copy, so that they neither recompute it nor lose it
    with an executor. Spark's cleaner removes it once the frame is no longer used, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sample_by_hash(df: DataFrame, key: str, rows: int, *, seed: int = 0) -> DataFrame:
    """At most ``rows`` rows of ``df`` with the smallest hashes of ``key``.

    The choice depends only on the keys, so reruns agree. Only keys are sorted; the
    bounded list of chosen keys is then broadcast back to the full rows. Rows with a
    null key are left out, and repeated keys are drawn together.
    """
    order = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    chosen = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(order, key).limit(rows)
    return df.join(F.broadcast(chosen), key, "left_semi")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]
