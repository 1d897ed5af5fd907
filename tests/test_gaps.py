"""Coverage gaps against a brute-force version, on points made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from conftest import assert_same_rows, oracle

from cirrus.operators.components import connected_components
from cirrus.operators.gaps import coverage_gaps
from cirrus.plans import clustering


def _gaps(points, stations, radius):
    def apart(p, q):
        return math.sqrt((p[0] - q[0]) * (p[0] - q[0]) + (p[1] - q[1]) * (p[1] - q[1]))

    nearest = {p: min((apart(p, s) for s in stations), default=None) for p in points}
    left = {p for p in points if nearest[p] is None or nearest[p] > radius}
    found = []
    while left:
        group, todo = [], [left.pop()]
        while todo:
            at = todo.pop()
            group.append(at)
            close = {p for p in left if apart(at, p) <= radius}
            left -= close
            todo += close
        spot = min(group, key=lambda p: (-(nearest[p] or 0), p))
        found.append((*spot, sum(points.count(p) for p in group), nearest[spot]))
    return found


@pytest.mark.parametrize(
    ("seed", "count", "stations", "spread"), [(1, 400, 6, 12.0), (2, 700, 0, 25.0), (3, 500, 3, 18.0), (4, 1, 1, 9.0), (5, 0, 3, 1.0)]
)
def test_gaps_match_brute_force(spark, seed, count, stations, spread):
    rng = random.Random(seed)

    def some(n):
        # Quarters repeat points and make distances of exactly the radius, which doubles hold exactly.
        return [(rng.randint(-4 * int(spread), 4 * int(spread)) / 4, rng.randint(-20, 20) / 4) for _ in range(n)]

    points, near = some(count), some(stations)
    found = coverage_gaps(
        spark.createDataFrame(points, "x double, y double"), spark.createDataFrame(near, "x double, y double"), radius=0.5
    )
    assert_same_rows(found.collect(), _gaps(points, near, 0.5))


def test_crowded_neighbours_are_linked_by_their_closest_points(spark):
    rng = random.Random(7)
    # Two rings: many points of neighbouring cells face each other at about the radius.
    points = [(r * math.cos(a), r * math.sin(a)) for r in (1.0, 1.9, 2.95) for a in (rng.uniform(0, 6.283) for _ in range(300))]
    found = coverage_gaps(spark.createDataFrame(points, "x double, y double"), spark.createDataFrame([], "x double, y double"), 1.0)
    assert_same_rows(found.collect(), _gaps(points, [], 1.0))


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(200)] + [(500, 501), (501, 500), (900, 900), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_gaps_of_towers_match_sql(spark, mid_dir):
    found = clustering.lte_coverage_gaps(spark, mid_dir).collect()
    assert_same_rows(found, oracle(mid_dir, clustering.LTE_COVERAGE_GAPS_SQL))
