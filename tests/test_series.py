"""Series statistics and anomaly searches: worked cases and agreement with SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cirrus.operators import ordered
from cirrus.operators import series as ops
from cirrus.plans import series as jobs
from cirrus.sources import measurements as ms

from conftest import assert_same_rows, oracle


def series_df(spark, values, metric="cpu"):
    rows = [("virt", "n1", "kvm", metric, 3600 * i, Decimal(str(v))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "suite string, node string, platform string, metric string, time long, value decimal(18,3)")


def test_spikes_example(spark):
    got = ops.find_spikes(series_df(spark, [100, 100, 111, 100, 109])).collect()
    assert [(r.value, r.median) for r in got] == [(Decimal("111.000"), 100.0)]


def test_spike_threshold_is_exact(spark):
    # Median 100.0005 (even count); 1.1 x median = 110.00055, so 110.001 is a spike and 110.000 is not.
    got = ops.find_spikes(series_df(spark, [100, 100.001, 110.001, 110.000, 90, 100, 95, 101])).collect()
    assert sorted(r.value for r in got) == [Decimal("110.001")]


def test_dips_example(spark):
    got = ops.find_dips(series_df(spark, [100, 96, 95, 100, 96, 100, 100])).collect()
    assert [(r.start_time, r.end_time, r.n, r.min_value) for r in got] == [(3600, 7200, 2, Decimal("95.000"))]


def test_summary_median_even_and_single(spark):
    rows = ops.series_summary(series_df(spark, [1, 2, 3, 4]).unionByName(series_df(spark, [5], metric="mem"))).collect()
    by_metric = {r.metric: r for r in rows}
    assert by_metric["cpu"].median == 2.5 and by_metric["cpu"].spread == Decimal("3.000")
    assert by_metric["mem"].stddev is None and by_metric["mem"].cv is None


def test_path_rules(spark):
    feed = spark.createDataFrame(
        [("virt/n1/kvm-disk-random.csv", 1, Decimal("1")), ("virt/n1/kvm_cpu.csv", 1, Decimal("1")),
         ("virt/n1/x/kvm-cpu.csv", 1, Decimal("1")), ("virt/n1/-cpu.csv", 1, Decimal("1")),
         ("virt/n1/kvm-.csv", 1, Decimal("1")), ("virt/n1/kvm-cpu.csv\n", 1, Decimal("1")),
         ("virt/n1/kvm-cpu.txt", 1, Decimal("1"))],
        "path string, time long, value decimal(18,3)",
    )
    got = [tuple(r) for r in ms.load_measurements(feed).collect()]
    assert got == [("virt", "n1", "kvm", "disk-random", 1, Decimal("1.000"))]


def test_quantiles_within_rank_bounds(spark, mid_dir):
    values = {}
    for row in oracle(mid_dir, f"SELECT * FROM {jobs._SAMPLES}"):
        values.setdefault(row[:4], []).append(row[5])
    for r in jobs.approx_series_quantiles(spark, mid_dir).collect():
        ordered = sorted(values[(r.suite, r.node, r.platform, r.metric)])
        n = len(ordered)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.load_measurements, jobs.LOAD_MEASUREMENTS_SQL),
        (jobs.validate_measurements, jobs.VALIDATE_MEASUREMENTS_SQL),
        (jobs.series_summary, jobs.SERIES_SUMMARY_SQL),
        (jobs.compare_to_baseline, jobs.COMPARE_TO_BASELINE_SQL),
        (jobs.compare_metrics, jobs.COMPARE_METRICS_SQL),
        (jobs.rank_platforms, jobs.RANK_PLATFORMS_SQL),
        (jobs.platform_report, jobs.PLATFORM_REPORT_SQL),
        (jobs.platform_consistency, jobs.PLATFORM_CONSISTENCY_SQL),
        (jobs.find_spikes, jobs.FIND_SPIKES_SQL),
        (jobs.find_dips, jobs.FIND_DIPS_SQL),
        (jobs.series_gaps, jobs.SERIES_GAPS_SQL),
        (jobs.late_samples, jobs.LATE_SAMPLES_SQL),
        (jobs.daily_series_summary, jobs.DAILY_SERIES_SUMMARY_SQL),
    ],
)
def test_series_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.append_measurements, jobs.APPEND_MEASUREMENTS_SQL),
        (jobs.benchmark_report_refresh, jobs.BENCHMARK_REPORT_REFRESH_SQL),
    ],
)
def test_history_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_append_keeps_existing_rows(spark, tmp_path):
    table = str(tmp_path / "history")
    first = series_df(spark, [1, 2])
    ms.append_measurements(first, table)
    ms.append_measurements(first, table)
    got = sorted(tuple(r) for r in ms.read_measurement_table(spark, table).collect())
    assert got == sorted([tuple(r) for r in first.collect()] * 2)


def test_validate_keeps_exactly_one_earliest_copy(spark):
    early, late = dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 2, 1)
    path = "virt/n1/kvm-cpu.csv"
    rows = [(path, 1, Decimal("5.000"), early)] * 30 + [(path, 1, Decimal("5.000"), late)] * 20
    rows += [(path, 2, None, early), ("virt/n1/kvmcpu.csv", 1, Decimal("1.000"), early), (path, 3, Decimal("1.000"), late)]
    feed = spark.createDataFrame(rows, "path string, time long, value decimal(18,3), arrived_at timestamp").repartition(4)
    accepted, rejected = ops.validate_measurements(feed)
    assert sorted((r.time, r.arrived_at) for r in accepted.collect()) == [(1, early), (3, late)]
    reasons = {}
    for r in rejected.collect():
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == {"repeat": 49, "null_value": 1, "bad_path": 1}


@pytest.mark.parametrize("copied", [0, 1000])
def test_validate_joins_only_repeated_samples(spark, monkeypatch, copied):
    monkeypatch.setattr(ordered, "MAX_COPIED", copied)
    path, value, at = "virt/n1/kvm-cpu.csv", Decimal("5.000"), dt.datetime(2026, 1, 1, 1)
    once = [(path, t, value, at) for t in range(10, 60)]
    # An unknown arrival counts as the earliest; samples without a time are not compared.
    odd = [(path, 1, value, None), (path, 1, value, at), (path, None, value, at), (path, None, value, at), (None, 1, value, at)]
    feed = spark.createDataFrame(once + odd, "path string, time long, value decimal(18,3), arrived_at timestamp").repartition(3)
    accepted, rejected = ops.validate_measurements(feed)
    assert {tuple(r) for r in rejected.collect()} == {(path, 1, value, at, "repeat"), (None, 1, value, at, "bad_path")}
    assert rejected.count() == 2 and accepted.count() == 53 and accepted.where("time = 1").first().arrived_at is None
    # The join is over once the rows are split.
    assert "Join" not in accepted._jdf.queryExecution().executedPlan().toString()
    assert [r.count() for r in ops.validate_measurements(feed.limit(0))] == [0, 0]


def test_series_files_round_trip(spark, tmp_path):
    # Made-up series files laid out as <suite>/<node>/<platform>-<metric>.csv with a time,value header.
    files = {
        "virt/host1/kvm-disk-random.csv": "time,value\n1545000000,581\n1545003600,576.5\n1545007200,590.125",
        "cloud/vm1/ec2-cpu.csv": "time,value\n1545000000,2132811.123\n",
        "cloud/vm1/notes.txt": "not a series",
        "cloud/vm1/ec2cpu.csv": "time,value\n1,2\n",
    }
    for rel, body in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    got = sorted(tuple(r) for r in ms.read_series_files(spark, str(tmp_path)).collect())
    assert got == [
        ("cloud", "vm1", "ec2", "cpu", 1545000000, Decimal("2132811.123")),
        ("virt", "host1", "kvm", "disk-random", 1545000000, Decimal("581.000")),
        ("virt", "host1", "kvm", "disk-random", 1545003600, Decimal("576.500")),
        ("virt", "host1", "kvm", "disk-random", 1545007200, Decimal("590.125")),
    ]


def test_series_files_of_one_suite_folder(spark, tmp_path):
    # Made-up flat folder of one machine's series, as the benchmark scripts write them.
    (tmp_path / "ec2-disk-sequential.csv").write_text("time,value\n1545000000,67900\n1545003600,67873.5")
    (tmp_path / "ec2-mem.csv").write_text("time,value\n1545000000,10.665")
    got = sorted(tuple(r) for r in ms.read_series_files(spark, str(tmp_path), suite="cloud", node="vm1").collect())
    assert got == [
        ("cloud", "vm1", "ec2", "disk-sequential", 1545000000, Decimal("67900.000")),
        ("cloud", "vm1", "ec2", "disk-sequential", 1545003600, Decimal("67873.500")),
        ("cloud", "vm1", "ec2", "mem", 1545000000, Decimal("10.665")),
    ]


def test_quantiles_of_tiny_series(spark):
    df = series_df(spark, [5]).unionByName(series_df(spark, [1, 9], metric="mem"))
    got = {r.metric: (r.n, r.p50, r.p95) for r in ops.approx_series_quantiles(df).collect()}
    assert got["cpu"] == (1, Decimal("5.000"), Decimal("5.000"))
    n, p50, p95 = got["mem"]
    assert n == 2 and p50 in (Decimal("1.000"), Decimal("9.000")) and p95 == Decimal("9.000")
