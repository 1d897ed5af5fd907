"""Hand-worked comparisons of platforms and of runs that share a machine."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest

from cirrus.operators import comparisons, ordered

SAMPLES = "suite string, node string, platform string, metric string, time long, value decimal(18,3)"
RUNS = "run_id long, suite string, node string, platform string, metric string, start_ns long, end_ns long"


def _differences(spark, metric, **values):
    rows = [("virt", "n", p, metric, i, Decimal(v)) for p, own in values.items() for i, v in enumerate(own)]
    found = comparisons.platform_differences(spark.createDataFrame(rows, SAMPLES)).collect()
    return {(r.platform_a, r.platform_b): r for r in found}


def test_rank_sum_with_ties(spark):
    # Of the nine pairs a wins (3,1), (3,2), (2,1) and ties (2,2), (1,1), (3,3): 3 + 1.5.
    tied = _differences(spark, "cpu", a=[1, 2, 3], b=[1, 2, 3])["a", "b"]
    assert (tied.n_a, tied.n_b, tied.share, tied.z, tied.differs) == (3, 3, 0.5, 0, False)
    # All 400 pairs go to b, without ties: z = -0.5 * 400 / sqrt(400 / 12 * 41).
    apart = _differences(spark, "cpu", b=range(100, 120), a=range(20))["a", "b"]
    assert apart.share == 0 and apart.differs and apart.z == pytest.approx(-200 / math.sqrt(400 / 12 * 41))
    # In a benchmark where less is better the same values favour a.
    assert _differences(spark, "mem", b=range(100, 120), a=range(20))["a", "b"].share == 1
    same = _differences(spark, "cpu", a=[5, 5], b=[5], c=[5, 6])
    assert set(same) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert same["a", "b"].z is None and not same["a", "b"].differs and same["a", "c"].share == 0.25


def test_overlapping_runs_disturb_each_other(spark):
    spans = {1: (0, 10), 2: (10, 20), 3: (19, 25), 4: (30, 90), 5: (40, 50), 6: (60, 70), 7: (90, 95), 8: (96, 96), 9: (97, None), 10: (100, 101)}
    rows = [(i, "virt", "n", "kvm", "cpu", *span) for i, span in spans.items()]
    rows += [rows[0], (11, "virt", "other", "kvm", "cpu", 0, 1000), (12, "cloud", "n", "kvm", "cpu", 0, 1000)]
    table = spark.createDataFrame(rows, RUNS)
    found = {r.run_id: r.disturbed for r in comparisons.with_disturbance(table).collect()}
    assert {i for i, disturbed in found.items() if disturbed} == {2, 3, 4, 5, 6} and set(found) == {1, 2, 3, 4, 5, 6, 7, 10, 11, 12}
    values = spark.createDataFrame([(i, Decimal(i)) for i in range(1, 11)] + [(11, None)], "run_id long, value decimal(18,3)")
    effect = comparisons.contention_effect(table, values).collect()
    assert [tuple(r) for r in effect] == [("virt", "n", "kvm", "cpu", 3, 5, 6.0, 4.0, 4 / 6)]


def test_running_totals_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.randint(-5, 5)) for g in ("a", "b") for i in range(300 if g == "a" else 1)]
    found = ordered.with_earlier(spark.createDataFrame(rows, "g string, i long, v long").repartition(5), ["g"], ["i"], {"s": ("sum", "v"), "m": ("max", "v")})
    own = [v for g, _, v in rows if g == "a"]
    assert {(r.g, r.i): (r.s, r.m) for r in found.collect()} == {
        (g, i): (sum(own[:i]), max(own[:i], default=None)) for g, i, _ in rows
    }
