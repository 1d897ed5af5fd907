"""Streaming jobs run over the table folder as a landing folder of feed files.

Each call starts from a fresh checkpoint and output table in the session's
workspace, consumes every file available, stops, and returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.plans import routes, series, text
from cirrus.session import table_path, workspace
from cirrus.sources.measurements import read_measurement_table
from cirrus.sources.versions import read_latest
from cirrus.streaming import jobs as st


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = workspace(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def ingest_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table after ingesting the whole feed: each distinct sample once."""
    table, checkpoint = _folders(spark, "ingest_measurements")
    st.ingest_measurements(st.file_stream(spark, tables_dir, st.FEED_SCHEMA, "measurements.parquet"), table, checkpoint)
    return read_measurement_table(spark, table)


def streaming_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series statistics kept current over the streamed feed."""
    table, checkpoint = _folders(spark, "streaming_series_summary")
    st.series_summary_stream(st.file_stream(spark, tables_dir, st.FEED_SCHEMA, "measurements.parquet"), table, checkpoint)
    return read_latest(spark, table)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over the streamed corpus lines."""
    table, checkpoint = _folders(spark, "streaming_word_count")
    st.word_count_stream(st.file_stream(spark, tables_dir, st.LINE_SCHEMA, "corpus_lines.parquet"), table, checkpoint)
    return read_latest(spark, table)


def streaming_replica_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica coverage report kept current over the streamed request log."""
    table, checkpoint = _folders(spark, "streaming_replica_coverage")
    deployments = spark.read.parquet(table_path(tables_dir, "deployments"))
    stream = st.file_stream(spark, tables_dir, st.REPLY_SCHEMA, "replies.parquet")
    st.replica_coverage_stream(stream, deployments, table, checkpoint)
    return read_latest(spark, table)


def backend_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a backend stopped answering while its deployment went on serving."""
    table, checkpoint = _folders(spark, "backend_outages")
    deployments = spark.read.parquet(table_path(tables_dir, "deployments"))
    st.backend_outage_stream(st.file_stream(spark, tables_dir, st.REPLY_SCHEMA, "replies.parquet"), deployments, table, checkpoint)
    return read_latest(spark, table)


# Oracle statements (DuckDB): after the whole feed, each output equals its batch report.
def _oracles() -> dict[str, str]:
    samples = series._SAMPLES
    keys = "suite, node, platform, metric"
    return {
        "ingest": f"SELECT {keys}, time, value FROM {samples}",
        "summary": (
            f"SELECT {keys}, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean, min(value) AS min, "
            f"max(value) AS max, stddev_samp(value::DOUBLE) AS stddev FROM {samples} GROUP BY ALL"
        ),
        "words": text.WORD_COUNT_SQL,
        "coverage": routes.REPLICA_COVERAGE_SQL,
    }


_SQL = _oracles()
INGEST_MEASUREMENTS_SQL = _SQL["ingest"]
STREAMING_SERIES_SUMMARY_SQL = _SQL["summary"]
STREAMING_WORD_COUNT_SQL = _SQL["words"]
STREAMING_REPLICA_COVERAGE_SQL = _SQL["coverage"]
BACKEND_OUTAGES_SQL = f"""
WITH p AS (SELECT r.*, d.backends, row_number() OVER (PARTITION BY deployment ORDER BY sent_at, request_id) AS pos,
                  count(*) OVER (PARTITION BY deployment) AS total FROM {routes._PARSED} r JOIN deployments d USING (deployment)),
g AS (SELECT *, lead(pos) OVER w AS following, lead(sent_at) OVER w AS back FROM p WINDOW w AS (PARTITION BY deployment, backend ORDER BY pos))
SELECT deployment, backend, request_id AS last_request, sent_at AS last_seen, back, (coalesce(following, total + 1) - pos - 1)::BIGINT AS missed
FROM g WHERE missed > 10 * backends
"""
