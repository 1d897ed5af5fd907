"""Measurement series: the raw feed, series files, and the partitioned history table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.series import SERIES_KEYS, path_is_valid, path_part

FEED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("value", T.DecimalType(18, 3)),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
SAMPLE_SCHEMA = T.StructType(
    [T.StructField("time", T.LongType()), T.StructField("value", T.DecimalType(18, 3))]
)
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("value", T.DecimalType(18, 3)),
        T.StructField("batch", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("metric", T.StringType()),
    ]
)
APPENDED = "appended"
SAMPLE_COLUMNS = SERIES_KEYS + ["time", "value"]


def load_measurements(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Series rows (suite, node, platform, metric, time, value) from a feed of (path, time, value).

    Series identity comes only from the path; rows with a malformed path are left
    out (``malformed_paths`` lists them). Repeats and null values are kept, and so
    are the feed columns named in ``keep``.
    """
    path = F.col("path")
    return feed.where(path_is_valid(path)).select(
        *[path_part(path, i + 1).alias(k) for i, k in enumerate(SERIES_KEYS)], "time", "value", *keep
    )


def malformed_paths(feed: DataFrame) -> DataFrame:
    """Feed rows whose path does not name a series."""
    return feed.where(~path_is_valid(F.col("path")))


def read_series_files(spark: SparkSession, root: str, suite: str | None = None, node: str = "") -> DataFrame:
    """Load series files with a time,value header as one table.

    Without ``suite`` the files sit at ``<root>/<suite>/<node>/<platform>-<metric>.csv``.
    With ``suite`` they sit directly in ``root`` as ``<platform>-<metric>.csv``, one
    folder per suite and machine, and ``suite`` and ``node`` name them.
    """
    files = (
        spark.read.schema(SAMPLE_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .csv(root)
    )
    full = F.col("_metadata.file_path")
    if suite is None:
        relative = F.regexp_extract(full, r"([^/]*/[^/]*/[^/]*)\z", 1)
    else:
        relative = F.concat(F.lit(f"{suite}/{node}/"), F.col("_metadata.file_name"))
    return load_measurements(files.select(relative.alias("path"), "time", "value"))


def append_measurements(rows: DataFrame, table: str, batch: str = APPENDED) -> str:
    """Append series rows to the history table at ``table``, partitioned by batch, suite and metric.

    Existing rows are never touched; appending the same rows twice stores them twice.
    """
    stored = rows.select(*SAMPLE_COLUMNS, F.lit(batch).alias("batch"))
    stored.write.mode("append").partitionBy("batch", "suite", "metric").parquet(table)
    return table


def store_batch(rows: DataFrame, table: str, batch: str) -> None:
    """Store rows as the batch named ``batch``, in place of what an earlier attempt stored for it."""
    stored = rows.select(*SAMPLE_COLUMNS, F.lit(batch).alias("batch"))
    writer = stored.sortWithinPartitions("suite", "metric", "time").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch", "suite", "metric").parquet(table)


def read_measurement_table(spark: SparkSession, table: str, batch: str | None = None) -> DataFrame:
    """The history table, or one batch of it, with its columns in series order.

    A partition value cannot be empty, so a series without a suite comes back as null
    from the files and is given its empty suite again.
    """
    reader = spark.read.schema(TABLE_SCHEMA)
    rows = reader.parquet(table) if batch is None else reader.option("basePath", table).parquet(f"{table}/batch={batch}")
    return rows.withColumn("suite", F.coalesce("suite", F.lit(""))).select(*SAMPLE_COLUMNS)


def unstored_samples(rows: DataFrame, table: str, batch: str) -> DataFrame:
    """Distinct samples of ``rows`` that no batch of the table but ``batch`` itself holds.

    Only the stored samples of the same suites and metrics, between the first and last time
    in ``rows``, are looked up, so old history is not read again for new samples.
    """
    spark, new = rows.sparkSession, rows.select(*SAMPLE_COLUMNS).distinct()
    parts = ["suite", "metric"]
    known = new.agg(F.min("time").alias("first"), F.max("time").alias("last"), *[F.collect_set(c).alias(c) for c in parts]).first()
    try:
        stored = spark.read.schema(TABLE_SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return new
    named = [F.col(c).isin(known[c]) | F.col(c).isNull() for c in parts]
    stored = stored.where((F.col("batch") != batch) & named[0] & named[1] & F.col("time").between(known["first"], known["last"]))
    return new.join(stored.withColumn("suite", F.coalesce("suite", F.lit(""))), SAMPLE_COLUMNS, "left_anti")
