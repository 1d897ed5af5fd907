"""Timestamped measurement rows from benchmark runs.

A record job keeps the runs of one metric (each run once), reads each run's value
from its raw output, clock readings or download times, and returns one row per
run: suite, node, platform, metric, time (the hourly log time) and value, null
when the run produced nothing usable. Run output is first narrowed to the chosen
runs with a semi join, then reduced per run; the final join meets both sides
already partitioned by run_id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions import logs as fx
from cirrus.operators import toollogs as tl

SERIES_COLUMNS = ["suite", "node", "platform", "metric", "time", "value"]
RUN_COLUMNS = ["run_id", "suite", "node", "platform", "metric", "time", "start_ns", "end_ns"]


def runs_of(bench_runs: DataFrame, metric: str, suite: str | None = None) -> DataFrame:
    """Runs of one metric (and suite), each run_id once, with time = logged_at."""
    cond = F.col("metric") == metric
    if suite is not None:
        cond = cond & (F.col("suite") == suite)
    return (
        bench_runs.where(cond)
        .dropDuplicates(["run_id"])
        .select(*[c if c != "time" else F.col("logged_at").alias("time") for c in RUN_COLUMNS])
    )


def _with_values(runs: DataFrame, values: DataFrame, keep_run: bool) -> DataFrame:
    joined = runs.join(values.select("run_id", "value"), "run_id", "left")
    cols = RUN_COLUMNS + ["value"] if keep_run else SERIES_COLUMNS
    return joined.select(*cols)


def _lines_of(tool_log: DataFrame, runs: DataFrame) -> DataFrame:
    return tool_log.join(runs.select("run_id"), "run_id", "left_semi")


def _from_output(extract: Callable[[DataFrame], DataFrame], column: str, metric: str, suite: str | None = None):
    def record(bench_runs: DataFrame, tool_log: DataFrame, keep_run: bool = False) -> DataFrame:
        runs = runs_of(bench_runs, metric, suite)
        values = extract(_lines_of(tool_log, runs)).withColumnRenamed(column, "value")
        return _with_values(runs, values, keep_run)

    return record


record_cpu_kflops = _from_output(lambda t: tl.cpu_kflops(t, tool=None), "kflops", "cpu")
record_cpu_kflops.__doc__ = "KFLOPS samples of cpu runs from the last linpack line."
record_mem_seconds = _from_output(lambda t: tl.mem_sweep_seconds(t, tool=None), "seconds", "mem")
record_mem_seconds.__doc__ = "Duration samples of mem runs from the printed seconds."
record_sequential_read = _from_output(lambda t: tl.sequential_read_rate(t, tool=None), "kb_per_s", "disk-sequential")
record_sequential_read.__doc__ = "kB/s samples of disk-sequential runs from the dd 'copied' line."
record_random_read = _from_output(lambda t: tl.random_read_rate(t, tool=None), "kb_per_s", "disk-random", "cloud")
record_random_read.__doc__ = "kB/s samples of the cloud suite's disk-random runs from fio read bandwidth."
record_random_write_iops = _from_output(lambda t: tl.random_write_iops(t, tool=None), "iops", "disk-random", "virt")
record_random_write_iops.__doc__ = "IOPS samples of the virtualization suite's disk-random runs from fio."


def record_fork_seconds(bench_runs: DataFrame, keep_run: bool = False) -> DataFrame:
    """Duration samples of fork runs from their clocks cut to milliseconds."""
    runs = runs_of(bench_runs, "fork")
    with_value = runs.withColumn("value", fx.clock_seconds(F.col("start_ns"), F.col("end_ns")))
    return with_value.select(*(RUN_COLUMNS + ["value"] if keep_run else SERIES_COLUMNS))


def record_nginx_throughput(bench_runs: DataFrame, transfers: DataFrame, size_mb: int = 5120, keep_run: bool = False) -> DataFrame:
    """Per-download MB/s samples of nginx runs from their parallel download times."""
    runs = runs_of(bench_runs, "nginx")
    values = tl.transfer_throughput(_lines_of(transfers, runs), size_mb).select(
        "run_id", F.col("mb_per_s").alias("value")
    )
    return _with_values(runs, values, keep_run)


def recorded_kind(metric, suite):
    """Whether a run of this metric and suite has a record job."""
    return metric.isin("cpu", "mem", "disk-sequential", "fork", "nginx") | (
        (metric == "disk-random") & suite.isin("cloud", "virt")
    )


def all_records(bench_runs: DataFrame, tool_log: DataFrame, transfers: DataFrame, keep_run: bool = False) -> DataFrame:
    """The seven record jobs together, reading the run output once.

    One grouped pass over the output of the recorded runs picks, per run, every
    line any extractor needs (the last line, and the last line holding 'copied',
    'READ: bw=', 'aggrb=' or 'write: IOPS='); the value is then parsed according
    to the run's metric and suite. Rows equal those of the separate record jobs.
    """
    metric, suite = F.col("metric"), F.col("suite")
    runs = (
        bench_runs.where(recorded_kind(metric, suite))
        .dropDuplicates(["run_id"])
        .select(*[c if c != "time" else F.col("logged_at").alias("time") for c in RUN_COLUMNS])
    )
    lines = _lines_of(tool_log, runs).select("run_id", "line_no", fx.without_cr(F.col("line")).alias("line"))
    line, line_no = F.col("line"), F.col("line_no")
    picked = lines.groupBy("run_id").agg(
        F.max_by("line", "line_no").alias("last"),
        fx.last_line_where(line, line_no, line.contains("copied")).alias("copied"),
        fx.last_line_where(line, line_no, line.contains("READ: bw=")).alias("read"),
        fx.last_line_where(line, line_no, line.contains("aggrb=")).alias("aggrb"),
        fx.last_line_where(line, line_no, line.contains("write: IOPS=")).alias("write"),
    )
    nginx = tl.transfer_throughput(_lines_of(transfers, runs.where(metric == "nginx"))).select(
        "run_id", F.col("mb_per_s").alias("throughput")
    )
    joined = runs.join(picked, "run_id", "left").join(nginx, "run_id", "left")
    value = (
        F.when(metric == "cpu", fx.as_value(fx.field(F.col("last"), 7)))
        .when(metric == "mem", fx.plain_value(fx.trimmed(F.col("last"))))
        .when(metric == "disk-sequential", fx.dd_rate_kb(F.col("copied")))
        .when((metric == "disk-random") & (suite == "cloud"), fx.fio_read_kb(F.col("read"), F.col("aggrb")))
        .when((metric == "disk-random") & (suite == "virt"), fx.fio_write_iops(F.col("write")))
        .when(metric == "fork", fx.clock_seconds(F.col("start_ns"), F.col("end_ns")))
        .when(metric == "nginx", F.col("throughput"))
    )
    return joined.withColumn("value", value).select(*(RUN_COLUMNS + ["value"] if keep_run else SERIES_COLUMNS))


def validate_tool_output(bench_runs: DataFrame, tool_log: DataFrame, transfers: DataFrame) -> DataFrame:
    """Runs whose record job yields no value, with the reason.

    no_clock: fork run without an end reading; no_transfers: nginx run without a
    readable download time; no_output: other run without any output line;
    no_result: output present but no value could be read from it.
    """
    failed = all_records(bench_runs, tool_log, transfers, keep_run=True).where(F.col("value").isNull())
    printed = tool_log.select("run_id").distinct().withColumn("has_output", F.lit(True))
    readable = (
        transfers.where(fx.transfer_seconds(F.col("time_total")).isNotNull())
        .select("run_id")
        .distinct()
        .withColumn("has_times", F.lit(True))
    )
    checked = failed.join(printed, "run_id", "left").join(readable, "run_id", "left")
    metric = F.col("metric")
    reason = (
        F.when((metric == "fork") & F.col("end_ns").isNull(), F.lit("no_clock"))
        .when((metric == "nginx") & F.col("has_times").isNull(), F.lit("no_transfers"))
        .when(~metric.isin("fork", "nginx") & F.col("has_output").isNull(), F.lit("no_output"))
        .otherwise(F.lit("no_result"))
    )
    return checked.select("run_id", "suite", "node", "platform", "metric", reason.alias("reason"))
