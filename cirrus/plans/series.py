"""Measurement series jobs: loading the feed, checks, statistics, comparisons and anomalies.

The feed table ``measurements`` holds (path, time, value, arrived_at); series
identity lives only in the path ``<suite>/<node>/<platform>-<metric>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import comparisons
from cirrus.operators import records as rec
from cirrus.operators import series as ops
from cirrus.plans import benchmarks as benchmark_jobs
from cirrus.session import checkpoint_root, table_path, workspace
from cirrus.sources import measurements as ms
from cirrus.sources.measurements import FEED_SCHEMA


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw measurement feed, read with its explicit schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "measurements"))


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null samples of well-formed series, written once for reports that read them repeatedly.

    A reliable checkpoint in the shared checkpoint folder lets every branch of a report
    read the de-duplicated rows instead of repeating the scan and the shuffle.
    """
    checkpoint_root(spark)
    return samples_once(spark, tables_dir).checkpoint()


def samples_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same samples for reports that need them in a single pass."""
    return ops.clean_samples(ms.load_measurements(feed(spark, tables_dir)))


def load_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed rows of well-formed series; malformed paths are written aside."""
    rows = feed(spark, tables_dir)
    ms.malformed_paths(rows).write.mode("errorifexists").parquet(workspace(spark, "malformed_paths"))
    return ms.load_measurements(rows)


def validate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed rows with a reason; accepted rows go to the clean series table."""
    accepted, rejected = ops.validate_measurements(feed(spark, tables_dir))
    out = workspace(spark, "validate_measurements")
    ms.append_measurements(ms.load_measurements(accepted), f"{out}/clean")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level, spread and consistency of every series."""
    return ops.series_summary(samples(spark, tables_dir))


def compare_to_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform means per metric relative to the suite's baseline platform."""
    return ops.compare_to_baseline(samples_once(spark, tables_dir))


def compare_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequential against random disk figures per platform."""
    return ops.compare_metrics(samples_once(spark, tables_dir), "disk-sequential", "disk-random")


def rank_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platforms ranked per suite and metric."""
    return ops.rank_platforms(samples_once(spark, tables_dir))


def find_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples more than 10% above their series median."""
    return ops.find_spikes(samples(spark, tables_dir), threshold=0.10)


def platform_spike_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each platform lies more than 10% above the median of its series."""
    return ops.platform_spike_rates(samples(spark, tables_dir), threshold=0.10)


def find_dips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more samples more than 3% below their series median."""
    return ops.find_dips(samples_once(spark, tables_dir), threshold=0.03, min_len=2)


def platform_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite, metric and platform: level, consistency, rank and ratio to baseline."""
    return ops.platform_report(samples(spark, tables_dir))


def platform_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platforms ranked by how steady their figures are (coefficient of variation)."""
    return ops.platform_consistency(samples_once(spark, tables_dir))


def approx_series_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of every series."""
    return ops.approx_series_quantiles(samples_once(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes of more than 1.5 hours in the hourly series."""
    return ops.series_gaps(samples_once(spark, tables_dir), max_step=5400)


def late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late samples reach the feed, per series (late = more than an hour)."""
    rows = ms.load_measurements(feed(spark, tables_dir), keep=("arrived_at",))
    return ops.late_samples(rows, lateness=3600)


def daily_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily level of every series."""
    return ops.daily_series_summary(samples_once(spark, tables_dir))


def _history_with_records(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    history = ms.load_measurements(feed(spark, tables_dir))
    ms.append_measurements(history, table)
    runs = spark.read.parquet(table_path(tables_dir, "bench_runs"))
    logs = spark.read.parquet(table_path(tables_dir, "tool_log"))
    transfers = spark.read.parquet(table_path(tables_dir, "transfers"))
    new_rows = rec.all_records(runs, logs, transfers).where(F.col("value").isNotNull())
    ms.append_measurements(new_rows, table)
    return ms.read_measurement_table(spark, table)


def append_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table after appending the newly recorded samples to the loaded feed."""
    return _history_with_records(spark, tables_dir, workspace(spark, "measurement_history"))


def benchmark_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record new runs, append them to the history, and rebuild the platform report."""
    out = workspace(spark, "benchmark_report")
    history = _history_with_records(spark, tables_dir, f"{out}/history")
    ops.platform_report(ops.clean_samples(history).checkpoint()).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def platform_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which platforms really differ in a benchmark, by a rank-sum test at the 1% level."""
    return comparisons.platform_differences(samples(spark, tables_dir))


# ---------------------------------------------------------------------------
# Oracle statements (DuckDB).

_PATH = "'([^/]*)/([^/]*)/([^/-]+)-([^/]+)[.]csv'"
LOAD_MEASUREMENTS_SQL = (
    f"SELECT regexp_extract(path, {_PATH}, 1) AS suite, regexp_extract(path, {_PATH}, 2) AS node, "
    f"regexp_extract(path, {_PATH}, 3) AS platform, regexp_extract(path, {_PATH}, 4) AS metric, time, value "
    f"FROM measurements WHERE regexp_full_match(path, {_PATH})"
)
_SAMPLES = f"(SELECT DISTINCT * FROM ({LOAD_MEASUREMENTS_SQL}) WHERE value IS NOT NULL)"
_KEYS = "suite, node, platform, metric"
_MEDIAN = "((quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2)"
SERIES_SUMMARY_SQL = f"""
SELECT {_KEYS}, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean, {_MEDIAN}::DOUBLE AS median,
       min(value) AS min, max(value) AS max, (max(value) - min(value))::DECIMAL(18,3) AS spread,
       stddev_samp(value::DOUBLE) AS stddev,
       CASE WHEN avg(value) <> 0 THEN stddev_samp(value::DOUBLE) / avg(value)::DOUBLE END AS cv
FROM {_SAMPLES} GROUP BY ALL
"""
_MEANS = f"(SELECT suite, metric, platform, avg(value)::DOUBLE AS mean FROM {_SAMPLES} GROUP BY ALL)"
_BASE = "CASE suite WHEN 'virt' THEN 'native' WHEN 'cloud' THEN 'ec2' END"
COMPARE_TO_BASELINE_SQL = f"""
SELECT m.suite, m.platform, m.metric, m.mean, CASE WHEN b.mean <> 0 THEN m.mean / b.mean END AS ratio
FROM {_MEANS} m LEFT JOIN (SELECT * FROM {_MEANS} WHERE platform = {_BASE}) b USING (suite, metric)
"""
COMPARE_METRICS_SQL = f"""
SELECT suite, platform, mean_a, mean_b, CASE WHEN mean_b <> 0 THEN mean_a / mean_b END AS ratio FROM (
  SELECT suite, platform, avg(value) FILTER (WHERE metric = 'disk-sequential')::DOUBLE AS mean_a,
         avg(value) FILTER (WHERE metric = 'disk-random')::DOUBLE AS mean_b
  FROM {_SAMPLES} WHERE metric IN ('disk-sequential', 'disk-random') GROUP BY ALL)
"""
_RANK = "(rank() OVER (PARTITION BY suite, metric ORDER BY CASE WHEN metric IN ('mem', 'fork') THEN mean ELSE -mean END))::INT"
RANK_PLATFORMS_SQL = f"SELECT suite, metric, platform, mean, {_RANK} AS rank FROM {_MEANS}"
_REPORT_RANK = (
    "(rank() OVER (PARTITION BY s.suite, s.metric "
    "ORDER BY CASE WHEN s.metric IN ('mem', 'fork') THEN s.mean ELSE -s.mean END))::INT"
)
PLATFORM_REPORT_SQL = f"""
WITH s AS (SELECT suite, metric, platform, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean,
                  {_MEDIAN}::DOUBLE AS median, stddev_samp(value::DOUBLE) AS stddev
           FROM {_SAMPLES} GROUP BY ALL)
SELECT s.suite, s.metric, s.platform, s.n, s.mean, s.median, s.stddev, {_REPORT_RANK} AS rank,
       CASE WHEN b.mean <> 0 THEN s.mean / b.mean END AS ratio
FROM s LEFT JOIN (SELECT suite, metric, mean FROM s WHERE platform = {_BASE}) b USING (suite, metric)
"""
PLATFORM_CONSISTENCY_SQL = f"""
WITH s AS (SELECT suite, metric, platform, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean,
                  stddev_samp(value::DOUBLE) AS stddev FROM {_SAMPLES} GROUP BY ALL),
c AS (SELECT *, CASE WHEN mean <> 0 THEN stddev / abs(mean) END AS cv FROM s)
SELECT suite, metric, platform, n, mean, stddev, cv,
       CASE WHEN cv IS NOT NULL THEN (rank() OVER (PARTITION BY suite, metric, cv IS NULL ORDER BY cv))::INT END AS rank
FROM c
"""
FIND_SPIKES_SQL = f"""
SELECT s.suite, s.node, s.platform, s.metric, s.time, s.value, m.median::DOUBLE AS median
FROM {_SAMPLES} s JOIN (SELECT {_KEYS}, {_MEDIAN} AS median FROM {_SAMPLES} GROUP BY ALL) m USING (suite, node, platform, metric)
WHERE s.value > 1.10 * m.median
"""
PLATFORM_SPIKE_RATES_SQL = f"""
SELECT suite, metric, platform, count(*)::BIGINT AS n, count(*) FILTER (WHERE value > 1.10 * median)::BIGINT AS spikes,
       count(*) FILTER (WHERE value > 1.10 * median) / count(*)::DOUBLE AS rate
FROM {_SAMPLES} JOIN (SELECT {_KEYS}, {_MEDIAN} AS median FROM {_SAMPLES} GROUP BY ALL) USING (suite, node, platform, metric)
GROUP BY ALL
"""
FIND_DIPS_SQL = f"""
WITH m AS (SELECT {_KEYS}, {_MEDIAN} AS median FROM {_SAMPLES} GROUP BY ALL),
p AS (SELECT s.*, m.median, row_number() OVER (PARTITION BY s.suite, s.node, s.platform, s.metric ORDER BY s.time, s.value) AS pos
      FROM {_SAMPLES} s JOIN m USING (suite, node, platform, metric)),
l AS (SELECT *, pos - row_number() OVER (PARTITION BY suite, node, platform, metric ORDER BY time, value) AS run
      FROM p WHERE value < 0.97 * median)
SELECT {_KEYS}, min(time) AS start_time, max(time) AS end_time, count(*)::BIGINT AS n, min(value) AS min_value
FROM l GROUP BY suite, node, platform, metric, run HAVING count(*) >= 2
"""
SERIES_GAPS_SQL = f"""
SELECT {_KEYS}, time AS gap_start, nxt AS gap_end, nxt - time AS seconds FROM (
  SELECT *, lead(time) OVER (PARTITION BY suite, node, platform, metric ORDER BY time) AS nxt
  FROM (SELECT DISTINCT {_KEYS}, time FROM {_SAMPLES})) WHERE nxt - time > 5400
"""
LATE_SAMPLES_SQL = f"""
SELECT {_KEYS}, count(*)::BIGINT AS n, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late, max(delay)::BIGINT AS max_delay
FROM (SELECT {_KEYS}, time, value, floor(epoch(min(arrived_at)))::BIGINT - time AS delay
      FROM (SELECT regexp_extract(path, {_PATH}, 1) AS suite, regexp_extract(path, {_PATH}, 2) AS node,
                   regexp_extract(path, {_PATH}, 3) AS platform, regexp_extract(path, {_PATH}, 4) AS metric,
                   time, value, arrived_at
            FROM measurements WHERE regexp_full_match(path, {_PATH}) AND value IS NOT NULL)
      GROUP BY suite, node, platform, metric, time, value)
GROUP BY ALL
"""
DAILY_SERIES_SUMMARY_SQL = f"""
SELECT {_KEYS}, epoch_ms(time * 1000)::DATE AS day, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean,
       min(value) AS min, max(value) AS max
FROM {_SAMPLES} GROUP BY ALL
"""
VALIDATE_MEASUREMENTS_SQL = f"""
SELECT path, time, value, arrived_at, reason FROM (
  SELECT *, CASE WHEN NOT regexp_full_match(path, {_PATH}) THEN 'bad_path'
                 WHEN value IS NULL THEN 'null_value'
                 WHEN row_number() OVER (PARTITION BY path, time, value ORDER BY arrived_at) > 1 THEN 'repeat' END AS reason
  FROM measurements) WHERE reason IS NOT NULL
"""

_RECORDED = " UNION ALL ".join(
    f"SELECT * FROM ({sql}) WHERE value IS NOT NULL"
    for sql in (
        benchmark_jobs.RECORD_CPU_KFLOPS_SQL, benchmark_jobs.RECORD_MEM_SECONDS_SQL, benchmark_jobs.RECORD_SEQUENTIAL_READ_SQL,
        benchmark_jobs.RECORD_RANDOM_READ_SQL, benchmark_jobs.RECORD_RANDOM_WRITE_IOPS_SQL, benchmark_jobs.RECORD_FORK_SECONDS_SQL,
        benchmark_jobs.RECORD_NGINX_THROUGHPUT_SQL,
    )
)
APPEND_MEASUREMENTS_SQL = f"{LOAD_MEASUREMENTS_SQL} UNION ALL {_RECORDED}"
BENCHMARK_REPORT_REFRESH_SQL = PLATFORM_REPORT_SQL.replace(
    _SAMPLES, f"(SELECT DISTINCT * FROM ({APPEND_MEASUREMENTS_SQL}) WHERE value IS NOT NULL)"
)
PLATFORM_DIFFERENCES_SQL = f"""
WITH s AS MATERIALIZED (SELECT suite, metric, platform, value, metric IN ('mem', 'fork') AS less FROM {_SAMPLES}),
p AS (SELECT a.suite, a.metric, a.platform AS platform_a, b.platform AS platform_b, a.less,
             CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END AS above
      FROM s a JOIN s b ON a.suite = b.suite AND a.metric = b.metric AND a.platform < b.platform),
w AS (SELECT suite, metric, platform_a, platform_b, CASE WHEN less THEN 1 - avg(above::DOUBLE) ELSE avg(above::DOUBLE) END AS share
      FROM p GROUP BY suite, metric, platform_a, platform_b, less),
c AS (SELECT w.*, s.value, count(*) AS t, count(*) FILTER (WHERE s.platform = w.platform_a) AS a
      FROM w JOIN s ON s.suite = w.suite AND s.metric = w.metric AND s.platform IN (w.platform_a, w.platform_b) GROUP BY ALL),
n AS (SELECT suite, metric, platform_a, platform_b, share, sum(a)::BIGINT AS n_a, sum(t - a)::BIGINT AS n_b,
             sum(t)::DOUBLE AS n, sum(t::DOUBLE * t * t - t) AS tied, count(*) AS kinds FROM c GROUP BY ALL),
z AS (SELECT *, CASE WHEN kinds > 1 THEN (share - 0.5) * n_a * n_b / sqrt(n_a::DOUBLE * n_b / 12 * (n + 1 - tied / (n * (n - 1)))) END AS z FROM n)
SELECT suite, metric, platform_a, platform_b, n_a, n_b, share, z, coalesce(abs(z) > 2.576, false) AS differs FROM z
"""
