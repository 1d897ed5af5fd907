"""Per-run figures from benchmark output: worked cases and agreement with SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cirrus.operators import records as rec
from cirrus.operators import toollogs as tl
from cirrus.plans import benchmarks as jobs

from conftest import assert_same_rows, oracle


def log_df(spark, rows, tool):
    return spark.createDataFrame([(run, tool, no, line) for run, no, line in rows], "run_id long, tool string, line_no int, line string")


def values(df, column):
    return {r.run_id: r[column] for r in df.collect()}


def test_kflops_field_seven(spark):
    df = log_df(spark, [(1, 1, "    Reps Time(s) DGEFA   DGESL  OVERHEAD    KFLOPS"),
                        (1, 2, "       2  10.20  97.00%   0.50%   2.50%  1234.500\r"),
                        (2, 1, "       2  10.20  97.00%"),
                        (3, 1, "Segmentation fault")], "linpack")
    assert values(tl.cpu_kflops(df), "kflops") == {1: Decimal("1234.500"), 2: None, 3: None}


def test_dd_units(spark):
    rows = [(i, 1, f"1073741824 bytes (1.1 GB, 1.0 GiB) copied, 8.4 s, {rate}") for i, rate in
            enumerate(["900 kB/s", "67.9 MB/s", "1.2 GB/s", "5 B/s"])] + [(9, 1, "1024+0 records in")]
    got = values(tl.sequential_read_rate(log_df(spark, rows, "dd")), "kb_per_s")
    assert got == {0: Decimal("900"), 1: Decimal("67900"), 2: Decimal("1200000"), 3: None, 9: None}


def test_fio_read_and_write(spark):
    rows = [(1, 1, "   READ: bw=79.6MiB/s (83.5MB/s), io=768MiB"), (2, 1, "  READ: io=786432KB, aggrb=67813KB/s, minb=1"),
            (3, 1, "   READ: bw=100KiB/s (102kB/s)"), (4, 1, "   READ: bw=1.5GiB/s"), (5, 1, "   READ: bw=7MB/s"),
            (6, 1, "  write: IOPS=2457, BW=19.2MiB/s"), (7, 1, "  write: IOPS=12.3k, BW=48MiB/s"), (8, 1, "  write: IOPS=abc,")]
    df = log_df(spark, rows, "fio")
    read = values(tl.random_read_rate(df), "kb_per_s")
    assert read[1] == Decimal("99500") and read[2] == Decimal("67813") and read[3] == Decimal("122.1")
    assert read[4] == Decimal("1920000") and read[5] is None and read[6] is None
    write = values(tl.random_write_iops(df), "iops")
    assert write[6] == Decimal("2457") and write[7] == Decimal("12300") and write[8] is None and write[1] is None


def test_memsweep_plain_number(spark):
    df = log_df(spark, [(1, 1, " 10.665 \r"), (2, 1, "error: out of memory"), (3, 1, "1e3")], "memsweep")
    assert values(tl.mem_sweep_seconds(df), "seconds") == {1: Decimal("10.665"), 2: None, 3: None}


def test_clock_cut_to_millis(spark):
    runs = spark.createDataFrame([(1, 1999999, 3000000), (2, 5, None)], "run_id long, start_ns long, end_ns long")
    assert values(tl.run_durations(runs), "seconds") == {1: Decimal("0.002"), 2: None}


def test_transfer_truncation(spark):
    df = spark.createDataFrame([(1, 1, "14,137"), (1, 2, "14.138"), (2, 1, None), (3, 1, "0,0001")], "run_id long, conn int, time_total string")
    got = {r.run_id: (r.n, r.avg_seconds, r.mb_per_s) for r in tl.transfer_throughput(df).collect()}
    assert got[1] == (2, Decimal("14.137"), Decimal("362.170"))
    assert got[2] == (0, None, None)
    assert got[3] == (1, Decimal("0.000"), None)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.cpu_kflops, jobs.CPU_KFLOPS_SQL),
        (jobs.mem_sweep_seconds, jobs.MEM_SWEEP_SECONDS_SQL),
        (jobs.sequential_read_rate, jobs.SEQUENTIAL_READ_RATE_SQL),
        (jobs.random_read_rate, jobs.RANDOM_READ_RATE_SQL),
        (jobs.random_write_iops, jobs.RANDOM_WRITE_IOPS_SQL),
        (jobs.run_durations, jobs.RUN_DURATIONS_SQL),
        (jobs.transfer_throughput, jobs.TRANSFER_THROUGHPUT_SQL),
        (jobs.record_cpu_kflops, jobs.RECORD_CPU_KFLOPS_SQL),
        (jobs.record_mem_seconds, jobs.RECORD_MEM_SECONDS_SQL),
        (jobs.record_sequential_read, jobs.RECORD_SEQUENTIAL_READ_SQL),
        (jobs.record_random_read, jobs.RECORD_RANDOM_READ_SQL),
        (jobs.record_random_write_iops, jobs.RECORD_RANDOM_WRITE_IOPS_SQL),
        (jobs.record_fork_seconds, jobs.RECORD_FORK_SECONDS_SQL),
        (jobs.record_nginx_throughput, jobs.RECORD_NGINX_THROUGHPUT_SQL),
    ],
)
def test_log_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_validate_tool_output_lists_null_records(spark, mid_dir):
    listed = jobs.validate_tool_output(spark, mid_dir).collect()
    reasons = {r.reason for r in listed}
    assert reasons <= {"no_clock", "no_transfers", "no_output", "no_result"}
    nulls = 0
    for sql in [jobs.RECORD_CPU_KFLOPS_SQL, jobs.RECORD_MEM_SECONDS_SQL, jobs.RECORD_SEQUENTIAL_READ_SQL,
                jobs.RECORD_RANDOM_READ_SQL, jobs.RECORD_RANDOM_WRITE_IOPS_SQL, jobs.RECORD_FORK_SECONDS_SQL,
                jobs.RECORD_NGINX_THROUGHPUT_SQL]:
        nulls += sum(1 for row in oracle(mid_dir, sql) if row[-1] is None)
    assert len(listed) == nulls


def test_validate_tool_output_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.validate_tool_output(spark, mid_dir).collect(), oracle(mid_dir, jobs.VALIDATE_TOOL_OUTPUT_SQL))


def test_absurd_figures_give_null_not_failure(spark):
    fio = log_df(spark, [(1, 1, "  write: IOPS=99999999999999999999k,"), (2, 1, "   READ: bw=9999999999999999MiB/s")], "fio")
    assert values(tl.random_write_iops(fio), "iops") == {1: None, 2: None}
    assert values(tl.random_read_rate(fio), "kb_per_s")[2] is None
    transfers = spark.createDataFrame([(1, 1, "999999999999999.5")], "run_id long, conn int, time_total string")
    assert [tuple(r)[1:] for r in tl.transfer_throughput(transfers).collect()] == [(1, None, None)]


def test_one_pass_records_equal_the_separate_jobs(spark, mid_dir):
    runs = spark.read.parquet(f"{mid_dir}/bench_runs.parquet")
    logs = spark.read.parquet(f"{mid_dir}/tool_log.parquet")
    transfers = spark.read.parquet(f"{mid_dir}/transfers.parquet")
    separate = [
        rec.record_cpu_kflops(runs, logs, True), rec.record_mem_seconds(runs, logs, True),
        rec.record_sequential_read(runs, logs, True), rec.record_random_read(runs, logs, True),
        rec.record_random_write_iops(runs, logs, True), rec.record_fork_seconds(runs, True),
        rec.record_nginx_throughput(runs, transfers, keep_run=True),
    ]
    union = separate[0]
    for part in separate[1:]:
        union = union.unionByName(part)
    assert_same_rows(rec.all_records(runs, logs, transfers, keep_run=True).collect(), [tuple(r) for r in union.collect()])
