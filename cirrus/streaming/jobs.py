"""Restart-safe streaming jobs over files that keep arriving in a landing folder.

Each job reads new Parquet files of a feed as a file stream, keeps its progress
and state in a checkpoint folder, and processes everything available before it
stops (``availableNow``), so it can run on a schedule and resume where it left
off. Output tables:

- ingestion stores every micro-batch as a batch of the measurement table, which a
  replay replaces. Copies are recognised by looking new samples up in that table,
  whenever the first one arrived, so the query keeps no state;
- running reports are recomputed from the query state after each micro-batch and
  published as a new version of their table (``cirrus.sources.versions``), so a
  stop at any point leaves readers the last complete report. An interrupted batch
  is replayed with the same state, so nothing is lost or counted twice.

The series report counts each distinct sample once and keeps one key per sample in
the state store for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.replies import reply_part, reply_parses, trimmed_reply
from cirrus.functions.series import SERIES_KEYS, mean
from cirrus.functions.text import words
from cirrus.operators.routes import LAST_REPLIES, coverage_report, outage_step
from cirrus.sources import versions
from cirrus.sources.measurements import FEED_SCHEMA, SAMPLE_COLUMNS, load_measurements, store_batch, unstored_samples

SAMPLE_FILE_SCHEMA = T.StructType(
    [T.StructField("time", T.LongType()), T.StructField("value", T.DecimalType(18, 3))]
)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("deployment", T.StringType()),
        T.StructField("frontend", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """New Parquet data in ``folder`` whose names match ``glob``, as a stream.

    A match may be a file or a folder of files, as Spark writes tables.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # A path without a pattern would be taken for a folder, so the name is kept a pattern.
    pattern = glob if any(c in glob for c in "*?[{") else f"{{{glob}}}"
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def series_file_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """New series files ``.../<suite>/<node>/<platform>-<metric>.csv`` (header time,value) as a feed stream.

    Each delivery must be a new file, for example in a new batch folder
    ``<root>/<batch>/<suite>/<node>/...``: a file stream never re-reads a file it
    has seen, so appending to an existing file would go unnoticed. The path column
    is the last three parts of the file's location; ``arrived_at`` is the time the
    micro-batch read it.
    """
    reader = (
        spark.readStream.schema(SAMPLE_FILE_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    rows = reader.csv(root)
    relative = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*/[^/]*/[^/]*)\z", 1)
    return rows.select(relative.alias("path"), "time", "value", F.current_timestamp().alias("arrived_at"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _publish_each_batch(result: DataFrame, table: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        versions.publish(out, table, batch_id)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_samples(stream: DataFrame) -> DataFrame:
    """Distinct non-null samples of well-formed series from a feed stream."""
    return load_measurements(stream).where(F.col("value").isNotNull()).dropDuplicates(SAMPLE_COLUMNS)


def ingest_measurements(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Add newly arrived samples to the measurement table, each distinct sample once.

    The table is partitioned by suite and metric; rows with a malformed path or no
    value are skipped. Each micro-batch replaces only its own partition ``batch``, so a
    replay after a failure stores nothing twice. Samples that batch jobs have appended to
    the same table are not stored again either.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        store_batch(unstored_samples(batch, table, name), table, name)

    query = (
        load_measurements(stream)
        .where(F.col("value").isNotNull())
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def series_summary_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep per-series n, mean, min, max and sample stddev current in ``table``."""
    stats = stream_samples(stream).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        mean("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").cast("double").alias("stddev"),
    )
    _publish_each_batch(stats, table, checkpoint)


def word_count_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep running word counts of the streamed lines in ``table``."""
    counts = (
        stream.select(F.explode(words(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    _publish_each_batch(counts, table, checkpoint)


def replica_coverage_stream(stream: DataFrame, deployments: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the replica coverage report of streamed requests current in ``table``.

    Every request contributes facts (deployment, kind, value): one request fact,
    its frontend, and for a parsed reply its backend, text and client-backend
    pairing. The state keeps one counter per distinct fact, so distinct counts stay
    exact across batches and restarts.
    """
    reply = F.col("reply")
    ok = reply_parses(reply)
    def fact(kind: str, value):
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    facts = stream.select(
        "deployment",
        F.explode(
            F.array(
                fact("request", F.lit("")),
                fact("frontend", F.col("frontend")),
                fact("backend", F.when(ok, reply_part(reply, "backend"))),
                fact("text", F.when(ok, trimmed_reply(reply))),
                fact("pairing", F.when(ok, F.to_json(F.struct(reply_part(reply, "client_ip").alias("c"), reply_part(reply, "backend").alias("b"))))),
            )
        ).alias("f"),
    ).select("deployment", "f.kind", "f.value").where(F.col("value").isNotNull())
    state = facts.groupBy("deployment", "kind", "value").agg(F.count(F.lit(1)).alias("n"))

    def report(batch: DataFrame) -> DataFrame:
        kind = F.col("kind")
        counts = batch.groupBy("deployment").agg(
            F.sum(F.when(kind == "request", F.col("n"))).alias("requests"),
            F.count(F.when(kind == "frontend", 1)).alias("frontends"),
            F.count(F.when(kind == "backend", 1)).alias("backends"),
            F.count(F.when(kind == "text", 1)).alias("reply_texts"),
            F.count(F.when(kind == "pairing", 1)).alias("pairings"),
        )
        return coverage_report(counts, deployments)

    _publish_each_batch(state, table, checkpoint, finish=report)


def backend_outage_stream(stream: DataFrame, deployments: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the list of backend outages current in ``table`` while requests stream in by the time they were sent.

    After each micro-batch the table lists all outages, those that still last with a null
    ``back``. What the next batch needs is published beside it, in ``<table>-state``: one row
    per backend. A replayed batch starts from the versions before it.
    """
    state = f"{table}-state"

    def carry_on(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known, listed = (versions.latest(spark, t, below=batch_id) for t in (state, table))
        last = spark.read.parquet(f"{state}/{known['folder']}") if known else spark.createDataFrame([], LAST_REPLIES)
        ended, lasting, newest = outage_step(batch, last, deployments)
        if listed:
            ended = spark.read.parquet(f"{table}/{listed['folder']}").where(F.col("back").isNotNull()).unionByName(ended)
        versions.publish(newest, state, batch_id)
        versions.publish(ended.unionByName(lasting), table, batch_id)

    query = (
        stream.writeStream.foreachBatch(carry_on)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
