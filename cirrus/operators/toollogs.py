"""Per-run figures read from raw benchmark output.

``tool_log`` holds one row per printed line (run_id, tool, line_no, line). Every
extractor is one grouped aggregation on run_id: the wanted line is picked with
``max_by`` over line numbers, which is combined inside each task before the
shuffle, and the figure is parsed with built-in string functions afterwards.
Repeated identical rows need no removal, since a copy cannot change a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions import logs as fx


def _lines(tool_log: DataFrame, tool: str | None) -> DataFrame:
    rows = tool_log if tool is None else tool_log.where(F.col("tool") == tool)
    return rows.select("run_id", "line_no", fx.without_cr(F.col("line")).alias("line"))


def _last_line(lines: DataFrame) -> DataFrame:
    return lines.groupBy("run_id").agg(F.max_by("line", "line_no").alias("line"))


def _last_matching(lines: DataFrame, **needles: str) -> DataFrame:
    return lines.groupBy("run_id").agg(
        *[
            fx.last_line_where(F.col("line"), F.col("line_no"), F.col("line").contains(needle)).alias(name)
            for name, needle in needles.items()
        ]
    )


def cpu_kflops(tool_log: DataFrame, tool: str | None = "linpack") -> DataFrame:
    """KFLOPS of each linpack run: field 7 of its last line."""
    last = _last_line(_lines(tool_log, tool))
    return last.select("run_id", fx.as_value(fx.field(F.col("line"), 7)).alias("kflops"))


def mem_sweep_seconds(tool_log: DataFrame, tool: str | None = "memsweep") -> DataFrame:
    """Seconds printed by each memory-sweep run on its last line; null if not a plain number."""
    last = _last_line(_lines(tool_log, tool))
    return last.select("run_id", fx.plain_value(fx.trimmed(F.col("line"))).alias("seconds"))


def sequential_read_rate(tool_log: DataFrame, tool: str | None = "dd") -> DataFrame:
    """kB/s of each dd run from its last 'copied' line."""
    last = _last_matching(_lines(tool_log, tool), line="copied")
    return last.select("run_id", fx.dd_rate_kb(F.col("line")).alias("kb_per_s"))


def random_read_rate(tool_log: DataFrame, factor: int = 1250, tool: str | None = "fio") -> DataFrame:
    """kB/s of each fio run from its last 'READ: bw=' line, else its 'aggrb=' line."""
    last = _last_matching(_lines(tool_log, tool), read="READ: bw=", aggrb="aggrb=")
    return last.select("run_id", fx.fio_read_kb(F.col("read"), F.col("aggrb"), factor).alias("kb_per_s"))


def random_write_iops(tool_log: DataFrame, tool: str | None = "fio") -> DataFrame:
    """Write IOPS of each fio run from its last 'write: IOPS=' line."""
    last = _last_matching(_lines(tool_log, tool), line="write: IOPS=")
    return last.select("run_id", fx.fio_write_iops(F.col("line")).alias("iops"))


def run_durations(runs: DataFrame) -> DataFrame:
    """Seconds of each run from its clocks cut to whole milliseconds; null without an end."""
    once = runs.select("run_id", "start_ns", "end_ns").dropDuplicates(["run_id"])
    return once.select("run_id", fx.clock_seconds(F.col("start_ns"), F.col("end_ns")).alias("seconds"))


def transfer_throughput(transfers: DataFrame, size_mb: int = 5120) -> DataFrame:
    """Per nginx run: readable downloads, their mean time and the per-download MB/s.

    Both results are cut (not rounded) to three decimals in exact integer
    arithmetic: the mean in milliseconds is sum_ns // (n * 10^6) on nanosecond
    units, and MB/s is size * 10^6 // mean_ms, read as thousandths.
    """
    times = transfers.select("run_id", fx.transfer_seconds(F.col("time_total")).alias("t"))
    per_run = times.groupBy("run_id").agg(F.count("t").alias("n"), F.sum("t").alias("total"))
    per_run = per_run.withColumn("total_ns", (F.col("total") * F.lit(1000000000)).try_cast("long"))
    avg_ms = F.when(F.col("n") > 0, F.expr("total_ns div (n * 1000000)"))
    per_run = per_run.withColumn("avg_ms", avg_ms)
    mbps_milli = F.when(F.col("avg_ms") > 0, F.expr(f"{size_mb * 1000000}L div avg_ms"))
    avg_ms = F.col("avg_ms")
    return per_run.select(
        "run_id",
        "n",
        (avg_ms / F.lit(1000)).cast(fx.VALUE).alias("avg_seconds"),
        (mbps_milli / F.lit(1000)).cast(fx.VALUE).alias("mb_per_s"),
    )
