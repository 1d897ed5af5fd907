"""Lasting and shared changes in series: made-up series with known answers, and SQL over whole tables."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from cirrus.operators import history as ops
from cirrus.plans import benchmarks, history, series, text

from conftest import assert_same_rows, oracle

SCHEMA = "suite string, node string, platform string, metric string, time long, value decimal(18,3)"


def _series(spark, levels, metric="cpu"):
    rows = [("virt", "n", "kvm", metric, 3600 * i, Decimal(str(v))) for i, v in enumerate(levels)]
    return spark.createDataFrame(rows, SCHEMA)


def test_lasting_shift_is_found_once_and_short_disturbance_is_not(spark):
    disturbed = _series(spark, [100] * 60 + [50] * 11 + [100] * 60)
    assert ops.change_points(disturbed, rows_per_bucket=50).count() == 0
    found = ops.change_points(_series(spark, [100] * 60 + [80] * 60 + [100.5] * 40), rows_per_bucket=50).collect()
    assert sorted((r.time // 3600, r.before, r.after) for r in found) == [(60, 100, 80), (120, 80, Decimal("100.5"))]


def test_results_do_not_depend_on_bucket_edges(spark):
    rng = random.Random(8)
    levels = [rng.choice([90, 100, 110]) + (i // 70 % 2) * 8 for i in range(600)]
    for search in (ops.change_points, lambda s, rows_per_bucket: ops.shared_slowdowns(s, rows_per_bucket=rows_per_bucket)):
        both = _series(spark, levels).unionByName(_series(spark, levels, "disk-random"))
        small, whole = (search(both, rows_per_bucket=n).collect() for n in (50, 5000))
        assert len(whole) > 2
        assert_same_rows(small, [tuple(r) for r in whole])


@pytest.mark.parametrize(
    "job,sql",
    [
        (history.series_change_points, history.SERIES_CHANGE_POINTS_SQL),
        (history.shared_slowdowns, history.SHARED_SLOWDOWNS_SQL),
        (history.metric_correlations, history.METRIC_CORRELATIONS_SQL),
        (history.daily_rhythm, history.DAILY_RHYTHM_SQL),
        (series.platform_spike_rates, series.PLATFORM_SPIKE_RATES_SQL),
        (series.platform_differences, series.PLATFORM_DIFFERENCES_SQL),
        (benchmarks.contention_effect, benchmarks.CONTENTION_EFFECT_SQL),
        (text.distinctive_words, text.DISTINCTIVE_WORDS_SQL),
        (text.common_phrases, text.COMMON_PHRASES_SQL),
    ],
)
def test_jobs_match_their_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_daily_rhythm_is_told_from_noise(spark):
    rng = random.Random(3)
    busy = [(100 - (20 if i % 24 in (9, 10) else 0) - (5 if i % 24 == 10 else 0)) * (1 + i // 240) for i in range(480)]
    noise = [100 + rng.randint(-9, 9) for _ in range(480)]
    slow = [10 + (i % 24 == 4) for i in range(240)]
    table = _series(spark, busy).unionByName(_series(spark, noise, "nginx")).unionByName(_series(spark, slow, "mem"))
    table = table.unionByName(_series(spark, [5, 5, 5], "fork")).unionByName(_series(spark, [-1] * 30, "disk-random"))
    found = {r.metric: r for r in ops.daily_rhythm(table).collect()}
    assert set(found) == {"cpu", "nginx", "mem", "fork"}
    assert (found["cpu"].worst_hour, found["mem"].worst_hour) == (10, 4) and found["mem"].worst_level == pytest.approx(1.1)
    assert found["cpu"].strength > 0.999 and found["mem"].strength == pytest.approx(1) and abs(found["nginx"].strength) < 0.2
    assert found["fork"].strength is None and found["fork"].n == 3
