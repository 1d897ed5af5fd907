"""Benchmark log jobs: per-run figures from raw output, and timestamped series rows.

Record jobs append their rows to one lasting table of the session's workspace,
partitioned by suite and metric, and return what they have appended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import comparisons
from cirrus.operators import records as rec
from cirrus.operators import toollogs as tl
from cirrus.session import table_path, workspace, workspace_root
from cirrus.sources.measurements import append_measurements, read_measurement_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def cpu_kflops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KFLOPS of every linpack run."""
    return tl.cpu_kflops(_table(spark, tables_dir, "tool_log"))


def mem_sweep_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds of every memory-sweep run."""
    return tl.mem_sweep_seconds(_table(spark, tables_dir, "tool_log"))


def sequential_read_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kB/s of every dd run."""
    return tl.sequential_read_rate(_table(spark, tables_dir, "tool_log"))


def random_read_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kB/s read bandwidth of every fio run (MiB/s counted as 1250 kB/s)."""
    return tl.random_read_rate(_table(spark, tables_dir, "tool_log"), factor=1250)


def random_write_iops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write IOPS of every fio run."""
    return tl.random_write_iops(_table(spark, tables_dir, "tool_log"))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of every run from its clocks."""
    return tl.run_durations(_table(spark, tables_dir, "bench_runs"))


def transfer_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean download time and per-download MB/s of every nginx run (5120 MB files)."""
    return tl.transfer_throughput(_table(spark, tables_dir, "transfers"), size_mb=5120)


def append_records(rows: DataFrame, table: str) -> DataFrame:
    """Append series rows to the measurement table at ``table``; returns them as read back from it."""
    batch = f"recorded-{uuid.uuid4().hex}"
    append_measurements(rows, table, batch)
    return read_measurement_table(rows.sparkSession, table, batch)


def _recorded(spark: SparkSession, tables_dir: str, make: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    runs = _table(spark, tables_dir, "bench_runs")
    logs = _table(spark, tables_dir, "tool_log")
    transfers = _table(spark, tables_dir, "transfers")
    return append_records(make(runs, logs, transfers), f"{workspace_root(spark)}/recorded_measurements")


def record_cpu_kflops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KFLOPS samples of cpu runs, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_cpu_kflops(r, t))


def record_mem_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory-sweep seconds samples, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_mem_seconds(r, t))


def record_sequential_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequential read kB/s samples, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_sequential_read(r, t))


def record_random_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud random read kB/s samples, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_random_read(r, t))


def record_random_write_iops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Virtualization random write IOPS samples, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_random_write_iops(r, t))


def record_fork_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fork duration samples, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_fork_seconds(r))


def record_nginx_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-download MB/s samples of nginx runs, appended to the history."""
    return _recorded(spark, tables_dir, lambda r, t, x: rec.record_nginx_throughput(r, x))


def validate_tool_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs without a value and why, also written to a quarantine table."""
    runs = _table(spark, tables_dir, "bench_runs")
    listed = rec.validate_tool_output(runs, _table(spark, tables_dir, "tool_log"), _table(spark, tables_dir, "transfers"))
    out = workspace(spark, "tool_output_quarantine")
    listed.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def contention_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each benchmark changes when another run on the same machine overlaps it."""
    runs = _table(spark, tables_dir, "bench_runs")
    values = rec.all_records(runs, _table(spark, tables_dir, "tool_log"), _table(spark, tables_dir, "transfers"), keep_run=True)
    return comparisons.contention_effect(runs, values)


# ---------------------------------------------------------------------------
# Oracle statements (DuckDB).

_LINES = "(SELECT DISTINCT run_id, tool, line_no, regexp_replace(line, '\\r$', '') AS line FROM tool_log)"
_LAST = "arg_max(line, line_no)"
_NUM = "[0-9]+(?:[.][0-9]+)?"


def _per_run(tool: str, value_sql: str, inner: str) -> str:
    return f"SELECT run_id, {value_sql} FROM (SELECT run_id, {inner} FROM {_LINES} WHERE tool = '{tool}' GROUP BY run_id)"


_KFLOPS = "TRY_CAST(split_part(regexp_replace(line, '[ \\t]+', ' ', 'g'), ' ', 7) AS DECIMAL(18,3))"
_MEM = (
    "CASE WHEN regexp_full_match(trim(line, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim(line, ' ' || chr(9) || chr(13)) AS DECIMAL(18,3)) END"
)
_DD = (
    "round(TRY_CAST(string_split_regex(trim(line, ' ' || chr(9) || chr(13)), '[ \\t]+')[-2] AS DECIMAL(24,6)) * "
    "CASE string_split_regex(trim(line, ' ' || chr(9) || chr(13)), '[ \\t]+')[-1] WHEN 'kB/s' THEN 1 WHEN 'MB/s' THEN 1000 "
    "WHEN 'GB/s' THEN 1000000 END, 1)::DECIMAL(18,3)"
)
_READ_TOKEN = "regexp_extract(rd, 'bw=([^ ,(]*)', 1)"
_FIO_READ = (
    f"CASE WHEN rd IS NOT NULL THEN round(TRY_CAST(regexp_extract({_READ_TOKEN}, '^({_NUM})(KiB|MiB|GiB)/s$', 1) AS DECIMAL(24,6)) * "
    f"CASE regexp_extract({_READ_TOKEN}, '^{_NUM}(KiB|MiB|GiB)/s$', 1) WHEN 'KiB' THEN 1.220703125 WHEN 'MiB' THEN 1250 "
    "WHEN 'GiB' THEN 1280000 END, 1)::DECIMAL(18,3) "
    f"ELSE round(TRY_CAST(regexp_extract(ag, 'aggrb=({_NUM})KB/s', 1) AS DECIMAL(24,6)), 1)::DECIMAL(18,3) END"
)
_IOPS_TOKEN = "regexp_extract(line, 'write: IOPS=([^,]*)', 1)"
_FIO_WRITE = (
    f"(TRY_CAST(regexp_extract({_IOPS_TOKEN}, '^({_NUM})k?$', 1) AS DECIMAL(24,6)) * "
    f"CASE WHEN ends_with({_IOPS_TOKEN}, 'k') THEN 1000 ELSE 1 END)::DECIMAL(18,3)"
)

CPU_KFLOPS_SQL = _per_run("linpack", f"{_KFLOPS} AS kflops", f"{_LAST} AS line")
MEM_SWEEP_SECONDS_SQL = _per_run("memsweep", f"{_MEM} AS seconds", f"{_LAST} AS line")
SEQUENTIAL_READ_RATE_SQL = _per_run("dd", f"{_DD} AS kb_per_s", "arg_max(line, line_no) FILTER (WHERE contains(line, 'copied')) AS line")
RANDOM_READ_RATE_SQL = _per_run(
    "fio", f"{_FIO_READ} AS kb_per_s",
    "arg_max(line, line_no) FILTER (WHERE contains(line, 'READ: bw=')) AS rd, "
    "arg_max(line, line_no) FILTER (WHERE contains(line, 'aggrb=')) AS ag",
)
RANDOM_WRITE_IOPS_SQL = _per_run("fio", f"{_FIO_WRITE} AS iops", "arg_max(line, line_no) FILTER (WHERE contains(line, 'write: IOPS=')) AS line")
_SECONDS = "((end_ns // 1000000 - start_ns // 1000000)::DECIMAL(20,0) / 1000)::DECIMAL(18,3)"
RUN_DURATIONS_SQL = f"SELECT run_id, {_SECONDS} AS seconds FROM (SELECT DISTINCT run_id, start_ns, end_ns FROM bench_runs)"
_TRANSFERS = """
SELECT run_id, n,
       (CASE WHEN n > 0 THEN (total * 1000000000)::BIGINT // (n * 1000000) END / 1000)::DECIMAL(18,3) AS avg_seconds,
       (CASE WHEN n > 0 AND (total * 1000000000)::BIGINT // (n * 1000000) > 0
             THEN 5120000000 // ((total * 1000000000)::BIGINT // (n * 1000000)) END / 1000)::DECIMAL(18,3) AS mb_per_s
FROM (SELECT run_id, count(t)::BIGINT AS n, sum(t) AS total
      FROM (SELECT run_id, TRY_CAST(replace(time_total, ',', '.') AS DECIMAL(24,9)) AS t FROM transfers) GROUP BY run_id)
"""
TRANSFER_THROUGHPUT_SQL = _TRANSFERS


def _record_sql(metric: str, values_sql: str, value_col: str, suite: str | None = None) -> str:
    cond = f"metric = '{metric}'" + (f" AND suite = '{suite}'" if suite else "")
    return (
        f"SELECT r.suite, r.node, r.platform, r.metric, r.logged_at AS time, v.{value_col} AS value "
        f"FROM (SELECT DISTINCT ON (run_id) * FROM bench_runs WHERE {cond}) r LEFT JOIN ({values_sql}) v USING (run_id)"
    )


def _any_tool(sql: str, tool: str) -> str:
    return sql.replace(f"WHERE tool = '{tool}'", "WHERE true")


RECORD_CPU_KFLOPS_SQL = _record_sql("cpu", _any_tool(CPU_KFLOPS_SQL, "linpack"), "kflops")
RECORD_MEM_SECONDS_SQL = _record_sql("mem", _any_tool(MEM_SWEEP_SECONDS_SQL, "memsweep"), "seconds")
RECORD_SEQUENTIAL_READ_SQL = _record_sql("disk-sequential", _any_tool(SEQUENTIAL_READ_RATE_SQL, "dd"), "kb_per_s")
RECORD_RANDOM_READ_SQL = _record_sql("disk-random", _any_tool(RANDOM_READ_RATE_SQL, "fio"), "kb_per_s", "cloud")
RECORD_RANDOM_WRITE_IOPS_SQL = _record_sql("disk-random", _any_tool(RANDOM_WRITE_IOPS_SQL, "fio"), "iops", "virt")
RECORD_FORK_SECONDS_SQL = (
    f"SELECT suite, node, platform, metric, logged_at AS time, {_SECONDS} AS value "
    "FROM (SELECT DISTINCT ON (run_id) * FROM bench_runs WHERE metric = 'fork')"
)
RECORD_NGINX_THROUGHPUT_SQL = _record_sql("nginx", TRANSFER_THROUGHPUT_SQL, "mb_per_s")


def _record_sql_with_run(metric: str, values_sql: str, value_col: str, suite: str | None = None) -> str:
    cond = f"metric = '{metric}'" + (f" AND suite = '{suite}'" if suite else "")
    return (
        f"SELECT r.run_id, r.suite, r.node, r.platform, r.metric, r.end_ns, v.{value_col} AS value "
        f"FROM (SELECT DISTINCT ON (run_id) * FROM bench_runs WHERE {cond}) r LEFT JOIN ({values_sql}) v USING (run_id)"
    )


_RECORDED_RUNS = " UNION ALL ".join(
    [
        _record_sql_with_run("cpu", _any_tool(CPU_KFLOPS_SQL, "linpack"), "kflops"),
        _record_sql_with_run("mem", _any_tool(MEM_SWEEP_SECONDS_SQL, "memsweep"), "seconds"),
        _record_sql_with_run("disk-sequential", _any_tool(SEQUENTIAL_READ_RATE_SQL, "dd"), "kb_per_s"),
        _record_sql_with_run("disk-random", _any_tool(RANDOM_READ_RATE_SQL, "fio"), "kb_per_s", "cloud"),
        _record_sql_with_run("disk-random", _any_tool(RANDOM_WRITE_IOPS_SQL, "fio"), "iops", "virt"),
        f"SELECT run_id, suite, node, platform, metric, end_ns, {_SECONDS} AS value "
        "FROM (SELECT DISTINCT ON (run_id) * FROM bench_runs WHERE metric = 'fork')",
        _record_sql_with_run("nginx", TRANSFER_THROUGHPUT_SQL, "mb_per_s"),
    ]
)
VALIDATE_TOOL_OUTPUT_SQL = f"""
SELECT f.run_id, f.suite, f.node, f.platform, f.metric,
       CASE WHEN f.metric = 'fork' AND f.end_ns IS NULL THEN 'no_clock'
            WHEN f.metric = 'nginx' AND NOT EXISTS (
                 SELECT 1 FROM transfers t WHERE t.run_id = f.run_id
                 AND TRY_CAST(replace(t.time_total, ',', '.') AS DECIMAL(24,9)) IS NOT NULL) THEN 'no_transfers'
            WHEN f.metric NOT IN ('fork', 'nginx') AND NOT EXISTS (
                 SELECT 1 FROM tool_log l WHERE l.run_id = f.run_id) THEN 'no_output'
            ELSE 'no_result' END AS reason
FROM ({_RECORDED_RUNS}) f WHERE f.value IS NULL
"""
CONTENTION_EFFECT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM bench_runs WHERE end_ns > start_ns),
d AS (SELECT r.*, EXISTS (SELECT 1 FROM r o WHERE o.suite = r.suite AND o.node = r.node AND o.run_id <> r.run_id
                          AND o.start_ns < r.end_ns AND r.start_ns < o.end_ns) AS disturbed FROM r),
v AS (SELECT d.suite, d.node, d.platform, d.metric, d.disturbed, f.value::DOUBLE AS value
      FROM d JOIN ({_RECORDED_RUNS}) f USING (run_id) WHERE f.value IS NOT NULL),
m AS (SELECT suite, node, platform, metric, count(*) FILTER (WHERE NOT disturbed)::BIGINT AS quiet,
             count(*) FILTER (WHERE disturbed)::BIGINT AS disturbed, avg(value) FILTER (WHERE NOT v.disturbed) AS mean_quiet,
             avg(value) FILTER (WHERE v.disturbed) AS mean_disturbed FROM v GROUP BY suite, node, platform, metric)
SELECT *, CASE WHEN mean_quiet <> 0 THEN mean_disturbed / mean_quiet END AS ratio FROM m
"""
