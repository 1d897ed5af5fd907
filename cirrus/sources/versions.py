"""Tables that are replaced as a whole: readers always find the last complete version.

Every version is written to a folder of its own inside the table's folder and then
published by one line in the table's list of versions. A write that stops halfway is never
published. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PUBLISHED_SCHEMA = "version long, folder string"


class VersionConflict(RuntimeError):
    """Raised when another writer has published the same version first."""


def _published(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{table}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(spark: SparkSession, table: str, below: int | None = None) -> Row | None:
    """Number and folder of the newest version, the one published first if writers collided; None if there is none.

    With ``below``, only versions of a smaller number count.
    """
    lines = _published(spark, table)
    if lines is not None and below is not None:
        lines = lines.where(F.col("version") < below)
    at = F.col("_metadata.file_modification_time")
    return None if lines is None else lines.orderBy(F.desc("version"), at, "folder").first()


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the newest version."""
    newest = latest(spark, table)
    if newest is None:
        raise FileNotFoundError(f"no version of {table} has been published")
    return spark.read.parquet(f"{table}/{newest['folder']}")


def publish(rows: DataFrame, table: str, version: int, refuse_second: bool = False) -> str:
    """Write ``rows`` as a version of ``table`` and publish it; returns its folder.

    With ``refuse_second``, a version that another writer has published meanwhile raises
    ``VersionConflict``: its rows were not seen here, so the caller has to merge again.
    """
    spark = rows.sparkSession
    folder = f"{uuid.uuid4().hex}/version={version}"
    rows.write.mode("errorifexists").parquet(f"{table}/{folder}")
    line = spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    line.write.mode("append").parquet(f"{table}/published")
    if refuse_second and _published(spark, table).where(F.col("version") == version).count() > 1:
        raise VersionConflict(f"version {version} of {table} was published by another writer")
    return f"{table}/{folder}"
