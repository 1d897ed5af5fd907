"""Order statistics over large groups: exact medians and bucketed scans against brute force."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest

from cirrus.operators import series as ops
from cirrus.operators import ordered
from cirrus.operators.ordered import exact_medians, values_at

KEYS = "suite string, node string, platform string, metric string, time long, value decimal(18,3)"


def make_series(spark, seed: int, groups: int = 4):
    rng = random.Random(seed)
    rows = []
    for g in range(groups):
        n = rng.choice([1, 2, 3, 7, 50, 400])
        t = 0
        for _ in range(n):
            t += rng.choice([3600, 3600, 3600, 7200, 9000, 3600 * 30])
            # Few distinct values create ties; a low level creates dips.
            base = 100 if rng.random() > 0.3 else 90
            rows.append(("virt", f"n{g}", "kvm", "cpu", t, Decimal(base) + Decimal(rng.choice(["0", "1", "2", "0.5", "3.001"]))))
    return rows, spark.createDataFrame(rows, KEYS)


def brute_dips(rows, threshold=0.03, min_len=2):
    series = {}
    for r in rows:
        series.setdefault(r[:4], []).append((r[4], r[5]))
    out = set()
    for key, samples in series.items():
        samples.sort()
        med = Decimal(str(statistics.median([v for _, v in samples])))
        run = []
        for t, v in samples + [(None, None)]:
            if v is not None and v < Decimal(str(1 - threshold)) * med:
                run.append((t, v))
                continue
            if len(run) >= min_len:
                out.add(key + (run[0][0], run[-1][0], len(run), min(x for _, x in run)))
            run = []
    return out


@pytest.mark.parametrize("seed", range(3))
def test_exact_medians_with_tiny_summaries(spark, seed):
    rows, df = make_series(spark, seed)
    # A tiny summary makes the band miss often, so the fallback is exercised too.
    for accuracy in (3, 10000):
        got = {tuple(r[:4]): r.median for r in exact_medians(df, ["suite", "node", "platform", "metric"], accuracy=accuracy).collect()}
        for key in got:
            values = [r[5] for r in rows if r[:4] == key]
            assert got[key] == statistics.median(values)


@pytest.mark.parametrize("seed", range(2))
def test_bucketed_dips_and_gaps_match_brute_force(spark, seed):
    rows, df = make_series(spark, seed)
    for per_bucket in (1, 3):
        got = {tuple(r) for r in ops.find_dips(df, rows_per_bucket=per_bucket).collect()}
        assert got == brute_dips(rows)
        gaps = {tuple(r) for r in ops.series_gaps(df, rows_per_bucket=per_bucket).collect()}
        want = set()
        for key in {r[:4] for r in rows}:
            times = sorted({r[4] for r in rows if r[:4] == key})
            want |= {key + (a, b, b - a) for a, b in zip(times, times[1:]) if b - a > 5400}
        assert gaps == want


def test_dips_of_more_series_than_are_copied(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_COPIED", 0)
    rows, df = make_series(spark, 5)
    assert {tuple(r) for r in ops.find_dips(df, rows_per_bucket=3).collect()} == brute_dips(rows)


def test_rows_are_numbered_where_their_range_lies(spark):
    rows = [("a", 3), ("a", 1), ("b", 5), ("a", 3), ("a", None), (None, 2), ("b", 4)]
    table = spark.createDataFrame(rows, "g string, v long").repartition(3)
    numbered = ordered.number_rows(table, ["g"], ["v"])
    # Equal rows take places one after the other, nulls come first, and rows without a group have no place.
    assert sorted((r.g, r.pos, r.v) for r in numbered.collect()) == [("a", 1, None), ("a", 2, 1), ("a", 3, 3), ("a", 4, 3), ("b", 1, 4), ("b", 2, 5)]
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert ordered.number_rows(table.limit(0), ["g"], ["v"]).count() == 0


def test_values_at_any_place_with_the_coarsest_summary(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SLICES", 3)
    rng = random.Random(9)
    groups = {"a": [rng.randint(0, 500) for _ in range(700)], "b": [7] * 90, "c": [5], "d": [1] * 50 + [2] + [3] * 50}
    table = spark.createDataFrame([(g, v) for g, own in groups.items() for v in own], "g string, value long")
    asked = [(g, p) for g, own in groups.items() for p in {1, len(own), len(own) // 2 + 1, len(own) // 3 + 1}]
    found = values_at(table, spark.createDataFrame(asked, "g string, place long"), ["g"], accuracy=20).collect()
    assert {(r.g, r.place): r.v for r in found} == {(g, p): sorted(groups[g])[p - 1] for g, p in asked}


def test_bands_too_large_to_order_are_narrowed(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_BAND", 0)
    monkeypatch.setattr(ordered, "_pick", lambda values, keys, ranks: _only_few(ranks, spark))
    rows = [("x", Decimal(v)) for v in range(1000)] + [("y", Decimal(v)) for v in (4, 1, 9)]
    found = exact_medians(spark.createDataFrame(rows, "g string, value decimal(18,3)"), ["g"]).collect()
    assert {r.g: (r.n, r.median) for r in found} == {"x": (1000, Decimal("499.5")), "y": (3, Decimal(4))}


def _only_few(ranks, spark):
    assert ranks.isEmpty()
    return spark.createDataFrame([], "g string, m_lo decimal(18,3), m_hi decimal(18,3)")
