"""Convex hulls against a brute-force version, and the extent of clusters."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cirrus.operators import coverage


def _corners(points):
    """Points that have all others on one side of a line through them and another point."""
    points = sorted(set(points))
    found = set()
    for a, b in itertools.permutations(points, 2):
        sides = [(b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) for p in points]
        if min(sides) >= 0:
            line = [p for p, s in zip(points, sides) if s == 0]
            found |= {min(line), max(line)}
    return found or set(points)


@pytest.mark.parametrize("seed", range(12))
def test_hull_matches_brute_force(seed):
    rng = random.Random(seed)
    points = [(float(rng.randint(0, 9 + seed)), float(rng.randint(0, 5 if seed % 3 else 0))) for _ in range(rng.choice([1, 2, 5, 40, 300]))]
    hull = coverage.convex_hull(*np.array(points).T)
    assert {tuple(p) for p in hull} == _corners(points) and len(hull) == len(_corners(points))


def test_area_of_known_shapes():
    far = 1e6
    square = [(far + x / 100, far + y / 100) for x in range(11) for y in range(11)] * 2
    assert coverage.hull_area(coverage.convex_hull(*np.array(square).T)) == pytest.approx(0.01, abs=1e-6)
    for flat in ([(1.0, 2.0)] * 3, [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)]):
        assert coverage.hull_area(coverage.convex_hull(*np.array(flat).T)) == 0


def test_coverage_merges_the_hulls_of_many_tasks(spark):
    rng = np.random.default_rng(3)
    at = np.vstack([rng.random((500, 2)).round(3), rng.random((500, 2)).round(3) + 10, [[30.0, 30.0]] * 4])
    points = spark.createDataFrame([tuple(map(float, p)) for p in at], "x double, y double").repartition(7)
    seeds = spark.createDataFrame([(1, 0.5, 0.5), (2, 10.5, 10.5), (3, 30.0, 30.0)], "centroid_id int, cx double, cy double")
    found = {r.centroid_id: r for r in coverage.cluster_coverage(points, seeds, radius=0.3).collect()}
    for label, own in ((1, at[:500]), (2, at[500:1000])):
        centre = own.mean(axis=0)
        assert np.allclose([found[label].cx, found[label].cy], centre) and found[label].n == 500
        assert found[label].share == (np.hypot(*(own - centre).T) <= 0.3).mean()
        assert found[label].area == pytest.approx(coverage.hull_area(coverage.convex_hull(*own.T)))
    assert (found[3].n, found[3].area, found[3].share) == (4, 0, 1)
    alone = coverage.cluster_coverage(points, seeds.limit(0), radius=100).collect()
    assert [(r.centroid_id, r.n, r.share) for r in alone] == [(-1, 1004, 1)] and alone[0].cx == pytest.approx(at[:, 0].mean())


def test_hulls_of_many_clusters_at_once():
    rng = np.random.default_rng(8)
    # Arcs that bend the other way take more passes than random points; some clusters are lines or single spots.
    arc = np.linspace(-1, 1, 400)
    label = np.concatenate([rng.integers(0, 300, 3000), np.full(800, 300), [301, 301, 302]])
    x = np.concatenate([rng.integers(0, 30, 3000), arc, arc + 2, [1, 5, 7]]).astype(float)
    y = np.concatenate([rng.integers(0, 30, 3000), arc**2, arc**2, [1, 5, 7]]).astype(float)
    corner, cx, cy = coverage.convex_hulls(label, x, y)
    assert set(corner) == set(label)
    for one in (*range(0, 300, 25), 301, 302):
        own = label == one
        assert {*zip(cx[corner == one], cy[corner == one])} == _corners([*zip(x[own], y[own])])
    # Between the lowest points of both arcs the hull is flat.
    assert not ((cx[corner == 300] > 0.01) & (cx[corner == 300] < 1.99) & (cy[corner == 300] < 0.99)).any()


def test_work_does_not_grow_with_the_number_of_clusters(spark):
    rng = np.random.default_rng(9)
    rows = [(i % 4000, float(a), float(b), 0.5) for i, (a, b) in enumerate(rng.random((20_000, 2)))]
    labelled = spark.createDataFrame(rows, "centroid_id int, x double, y double, distance double").coalesce(1)
    found = coverage.cluster_extents(labelled, radius=0.5)
    # No step works on one cluster at a time.
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()
    assert sorted((r.centroid_id, r.n, r.share) for r in found.collect()) == [(i, 5, 1) for i in range(4000)]
