"""Text line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USAGE = "an input location of text lines is required (text files, or a Parquet table with a line column)"


def read_lines(spark: SparkSession, path: str | None, column: str = "value") -> DataFrame:
    """One row per text line, as ``value``.

    A path ending in ``.parquet`` is read as a table and its ``column`` is used as
    the line; anything else is read as text files split at newlines. Lines are kept
    as they are: no trimming, case change or deduplication.
    """
    if not path:
        raise ValueError(USAGE)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col(column).alias("value"))
    return spark.read.option("lineSep", "\n").text(path)
