"""Seeded k-means: small cases worked by hand, laws, and agreement with SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cirrus.operators import clustering as km
from cirrus.operators import towers as tw
from cirrus.operators.nearest import Centroids, nearest
from cirrus.plans import clustering as jobs
from cirrus.sources.towers import TOWER_SCHEMA

from conftest import assert_same_rows, oracle

import numpy as np

SMALL = [
    ("LTE", 1, 10, 0.0), ("LTE", 2, 20, 10.0), ("LTE", 1, 30, 100.0),
    ("GSM", 1, 1, 1.0), ("UMTS", 1, 2, 3.0), ("GSM", 2, 3, 5.0), ("UMTS", 2, 4, 6.0),
    ("GSM", 3, 5, 7.0), ("CDMA", 1, 6, 2.0), ("gsm", 1, 7, 2.0),
]


def small_cells(spark, rows=SMALL):
    data = [(radio, 262, net, 1, cell, 0, lon, 0.0, 1, 1, 1, 1, 1, 0) for radio, net, cell, lon in rows]
    return spark.createDataFrame(data, TOWER_SCHEMA)


def clustered(spark, rows=SMALL, **kw):
    out = jobs.cluster_towers(small_cells(spark, rows), **kw).collect()
    return sorted((r.centroid_id, r.x) for r in out)


def centroids(spark, rows=SMALL, mnc=None, k=None, iterations=1):
    records = small_cells(spark, rows)
    seeds = tw.limit_seeds(tw.select_seeds(records, mnc), k)
    fit = km.fit_centroids(tw.select_points(records, mnc), Centroids.collect(seeds), iterations)
    return dict(zip(fit.centroids.ids.tolist(), fit.centroids.xs.tolist()))


def test_one_round(spark):
    assert centroids(spark, iterations=1) == {10: 3.0, 20: 6.5}
    assert clustered(spark, iterations=1) == [(10, 1.0), (10, 3.0), (20, 5.0), (20, 6.0), (20, 7.0)]


def test_two_rounds_fixed_point(spark):
    assert centroids(spark, iterations=2) == {10: 2.0, 20: 6.0}


def test_cap_and_networks(spark):
    assert centroids(spark, k=1, iterations=2) == {10: 4.4}
    assert centroids(spark, mnc=[1], iterations=2) == {10: 2.0}
    assert clustered(spark, mnc=[1], iterations=2) == [(10, 1.0), (10, 3.0)]
    assert centroids(spark, mnc=[1, 1, 2], iterations=1) == {10: 2.6, 20: 6.0}
    assert clustered(spark, mnc=[1, 1, 2], iterations=1) == [(10, 1.0), (10, 1.0), (10, 3.0), (10, 3.0), (20, 5.0), (20, 6.0)]


def test_no_seeds(spark):
    assert centroids(spark, mnc=[3], iterations=2) == {-1: 7.0}
    assert clustered(spark, mnc=[3], iterations=2) == [(-1, 7.0)]


def test_labels_without_seeds(spark):
    points = spark.createDataFrame([(1.0, 2.0)] * 2, "x double, y double")
    none = spark.createDataFrame([], "centroid_id int, cx double, cy double")
    found = km.label_with_seeds(points, none).collect()
    assert [(r.x, r.y, r.centroid_id, r.distance) for r in found] == [(1.0, 2.0, -1, None)] * 2


def test_shared_seed_ids_merge(spark):
    rows = [r if r[2] != 20 else ("LTE", 2, 10, 10.0) for r in SMALL]
    assert centroids(spark, rows, iterations=1) == {10: 4.4}


def test_invalid_parameters(spark):
    with pytest.raises(ValueError):
        jobs.cluster_towers(small_cells(spark), iterations=0)
    with pytest.raises(ValueError):
        jobs.cluster_towers(small_cells(spark), k=0)


def test_nearest_rules():
    c = Centroids.of([5, 3, 9], [1.0, -1.0, np.nan], [0.0, 0.0, 0.0])
    j, d = nearest(np.array([0.0, 2.0, np.nan]), np.array([0.0, 0.0, 0.0]), c)
    # Equal distances go to the lowest id; NaN never wins.
    assert c.ids[j[0]] == 3 and c.ids[j[1]] == 5 and j[2] == -1
    assert d[0] == 1.0 and np.isnan(d[2])
    empty = Centroids.of([], [], [])
    j, d = nearest(np.array([1.0]), np.array([1.0]), empty)
    assert j[0] == -1


def test_cost_never_rises(spark, small_dir):
    rows = jobs.cluster_cost_by_round(spark, small_dir).orderBy("round").collect()
    assert [r.round for r in rows] == list(range(1, 12))
    for a, b in zip(rows[1:], rows[2:]):
        assert b.clusters <= a.clusters and b.sse <= a.sse * (1 + 1e-12)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.assign_nearest, jobs.ASSIGN_NEAREST_SQL),
        (jobs.with_distance, jobs.WITH_DISTANCE_SQL),
        (jobs.cluster_sums, jobs.CLUSTER_SUMS_SQL),
        (jobs.update_centroids, jobs.UPDATE_CENTROIDS_SQL),
        (jobs.project_assignments, jobs.PROJECT_ASSIGNMENTS_SQL),
        (jobs.cell_cluster, jobs.CELL_CLUSTER_SQL),
        (jobs.cell_cluster_networks, jobs.CELL_CLUSTER_NETWORKS_SQL),
        (jobs.cell_cluster_capped, jobs.CELL_CLUSTER_CAPPED_SQL),
        (jobs.fit_centroids, jobs.FIT_CENTROIDS_SQL),
        (jobs.cluster_sizes, jobs.CLUSTER_SIZES_SQL),
        (jobs.cluster_cost_by_round, jobs.CLUSTER_COST_BY_ROUND_SQL),
    ],
)
def test_clustering_jobs_match_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir).collect(), oracle(small_dir, sql), digits=6)


@pytest.mark.parametrize("seed", range(12))
def test_pruned_search_equals_full_comparison(seed):
    from cirrus.operators.nearest import _brute

    rng = np.random.default_rng(seed)
    n, k = int(rng.integers(300, 3000)), int(rng.integers(33, 400))
    # Integer lattices make many exact ties; some ids repeat and some coordinates are NaN.
    x = rng.integers(0, 20, n).astype(float)
    y = rng.integers(0, 20, n).astype(float)
    x[: seed % 3] = np.nan
    cx = rng.integers(0, 20, k).astype(float)
    cy = rng.integers(0, 20, k).astype(float)
    cy[: seed % 2] = np.nan
    c = Centroids.of(rng.integers(0, k // 2 + 1, k), cx, cy)
    j, d = nearest(x, y, c)
    jb, db = _brute(x, y, c.xs, c.ys)
    def label(idx):
        return np.where(idx >= 0, c.ids[np.maximum(idx, 0)], -1)

    assert np.array_equal(label(j), label(jb))
    assert np.allclose(d, db, equal_nan=True)


def test_spatial_path_matches_broadcast_path(spark, small_dir):
    from cirrus.operators import spatial
    from cirrus.plans.towers import cells

    records = cells(spark, small_dir)
    points, seeds = tw.select_points(records), tw.select_seeds(records)
    # A small cell target forces many cells, salts and cross-cell copies.
    grid = spatial.build_grid(points, target=40)
    indexed = spatial.index_points(points, grid)
    got = spatial.spatial_labels(indexed, spatial.candidate_copies(grid, seeds)).collect()
    want = km.with_distance(points, Centroids.collect(seeds)).collect()
    assert_same_rows(got, [tuple(r) for r in want], digits=9)
    indexed.unpersist()


def test_spatial_rounds_match_broadcast_rounds(spark):
    records = small_cells(spark)
    points, seeds = tw.select_points(records), tw.select_seeds(records)
    spatial_run = sorted((r.centroid_id, r.x) for r in km.cell_cluster(points, seeds, iterations=2, max_broadcast=1).collect())
    assert spatial_run == [(10, 1.0), (10, 3.0), (20, 5.0), (20, 6.0), (20, 7.0)]
    spatial_stats = km.cost_by_round(points, seeds, iterations=2, max_broadcast=1)
    broadcast_stats = km.cost_by_round(points, seeds, iterations=2)
    assert [(s.clusters, s.sse) for s in spatial_stats] == [(s.clusters, s.sse) for s in broadcast_stats]
    assert [s.clusters for s in spatial_stats] == [2, 2, 2]
    no_seeds = tw.select_seeds(records, mnc=[3])
    assert [(r.centroid_id, r.x) for r in km.cell_cluster(tw.select_points(records, mnc=[3]), no_seeds, iterations=2, max_broadcast=0).collect()] == [(-1, 7.0)]


def test_cluster_lines_parse_back(spark, small_dir):
    lines = [r.line for r in jobs.format_cluster_lines(spark, small_dir).collect()]
    parsed = []
    for line in lines:
        assert line.startswith("(") and line.endswith(")")
        ident, coords = line[1:-1].split(",")
        x, y = coords.split(" ")
        parsed.append((int(ident), float(x), float(y)))
    assert_same_rows(parsed, [tuple(r) for r in jobs.cell_cluster(spark, small_dir).collect()], digits=12)


def test_printed_points_and_centroids(spark):
    pts = spark.createDataFrame([(1.5, 52.25)], "x double, y double")
    cents = spark.createDataFrame([(7, 13.0, 52.5)], "centroid_id int, cx double, cy double")
    assert km.format_points(pts).first().line == "1.5 52.25"
    assert km.format_centroids(cents).first().line == "7 13.0 52.5"


def test_label_with_seeds_either_way(spark, small_dir):
    from cirrus.plans.towers import cells

    records = cells(spark, small_dir)
    points, seeds = tw.select_points(records), tw.select_seeds(records)
    spatial_rows = km.label_with_seeds(points, seeds, max_broadcast=0).collect()
    broadcast_rows = km.label_with_seeds(points, seeds).collect()
    assert_same_rows(spatial_rows, [tuple(r) for r in broadcast_rows], digits=9)
    spatial_fit = km.fit_table(points, seeds, iterations=3, max_broadcast=0).collect()
    broadcast_fit = km.fit_table(points, seeds, iterations=3).collect()
    assert_same_rows(spatial_fit, [tuple(r) for r in broadcast_fit], digits=9)


def test_points_are_labelled_in_strips_of_the_area(spark):
    """However scattered the points come in, those searched for together lie close to each other."""
    at = (F.col("id") * 7919 % 20_000).cast("double")
    points = spark.range(0, 20_000, 1, 4).select(at.alias("x"), F.lit(0.0).alias("y"))
    seeds = spark.range(200).select(F.col("id").cast("int").alias("centroid_id"), (F.col("id") * 100.0).alias("cx"), F.lit(0.0).alias("cy"))
    labels = km.label_with_seeds(points, seeds).withColumn("task", F.spark_partition_id())
    found = labels.groupBy("task").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
    strips = sorted((r.low, r.high, r.n) for r in found.collect())
    assert sum(n for _, _, n in strips) == 20_000
    assert len(strips) > 1
    assert all(high < low for (_, high, _), (low, _, _) in zip(strips, strips[1:]))


def test_spatial_path_without_points(spark):
    records = small_cells(spark, [("LTE", 1, 10, 0.0), ("LTE", 2, 20, 10.0)])
    points, seeds = tw.select_points(records), tw.select_seeds(records)
    assert km.cell_cluster(points, seeds, iterations=2, max_broadcast=0).count() == 0
    assert km.fit_table(points, seeds, iterations=1, max_broadcast=0).count() == 0


def test_search_with_many_crowded_centroids():
    from cirrus.operators.nearest import _brute, prepare

    rng = np.random.default_rng(11)
    # Points and many more centroids, half of both crowded in a tiny area, on a coarse lattice for ties.
    x = np.round(np.concatenate([rng.normal(13.4, 0.01, 1500), rng.uniform(5, 15, 1500)]), 3)
    y = np.round(np.concatenate([rng.normal(52.5, 0.01, 1500), rng.uniform(47, 55, 1500)]), 3)
    cx = np.round(np.concatenate([rng.normal(13.4, 0.01, 6000), rng.uniform(5, 15, 6000)]), 3)
    cy = np.round(np.concatenate([rng.normal(52.5, 0.01, 6000), rng.uniform(47, 55, 6000)]), 3)
    c = Centroids.of(rng.integers(0, 4000, len(cx)), cx, cy)
    j, d = nearest(x, y, c, prepare(c))
    jb, db = _brute(x, y, c.xs, c.ys)
    assert np.array_equal(c.ids[j], c.ids[jb]) and np.allclose(d, db)


def test_comparisons_per_point_hardly_grow_with_the_centroids(monkeypatch):
    from cirrus.operators import nearest as search

    rng = np.random.default_rng(5)
    compared, full = [], search._brute

    def counted(x, y, cx, cy):
        compared.append(len(x) * len(cx))
        return full(x, y, cx, cy)

    monkeypatch.setattr(search, "_brute", counted)
    # Half of all points and centroids crowd in one spot, and every centroid has a twin with another id.
    x, y = np.concatenate([rng.normal(13.4, 0.01, (10_000, 2)), rng.uniform(5, 15, (10_000, 2))]).T
    for k in (1_000, 20_000):
        at = np.tile(np.concatenate([rng.normal(13.4, 0.01, (k, 2)), rng.uniform(5, 15, (k, 2))]), (2, 1))
        compared.clear()
        nearest(x, y, Centroids.of(np.arange(4 * k), *at.T))
        assert sum(compared) < 500 * len(x)


def test_infinite_coordinates_leave_other_labels_alone(spark):
    inf = float("inf")
    points = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (inf, 0.0), (0.0, -inf)], "x double, y double")
    seeds = spark.createDataFrame([(10, 1.0, 1.0), (20, inf, 1.0)], "centroid_id int, cx double, cy double")
    labels = [
        sorted((r.x, r.centroid_id) for r in km.label_with_seeds(points, seeds, max_broadcast=n).collect() if abs(r.x) < 3 and r.y > 0)
        for n in (10, 0)
    ]
    assert labels[0] == labels[1] == [(1.0, 10), (2.0, 10)]


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.cluster_cost_by_k, jobs.CLUSTER_COST_BY_K_SQL), (jobs.tower_cluster_refresh, jobs.TOWER_CLUSTER_REFRESH_SQL)],
)
def test_tower_jobs_match_their_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_caps_that_keep_all_seeds_change_nothing(spark):
    points = spark.createDataFrame([(float(i % 7), float(i % 5)) for i in range(40)], "x double, y double")
    seeds = spark.createDataFrame([(1, 0.0, 0.0), (2, 6.0, 4.0), (3, 3.0, 2.0)], "centroid_id int, cx double, cy double")
    two, five, every = km.cost_by_cap(points, seeds, [2, 5], iterations=3)
    assert (two.seeds, two.clusters) == (2, 2) and two.sse > every.sse
    assert (five.seeds, five.clusters, five.sse) == (every.seeds, every.clusters, every.sse)
    assert km.cost_by_cap(points.limit(0), seeds, [], iterations=1)[0].sse == 0
    assert km.cost_by_cap(points, seeds.limit(0), [], iterations=1)[0].clusters == 1


def test_crowded_seeds_are_compared_in_blocks(spark, monkeypatch):
    from cirrus.operators import spatial

    monkeypatch.setattr(spatial, "MAX_CANDIDATES", 400)
    rng = np.random.default_rng(12)
    # Seeds crowd in one spot amid the points, on a lattice that makes ties; some share their id.
    crowd = np.round(rng.normal(0.5, 0.01, (3000, 2)), 3)
    at = np.round(np.vstack([rng.random((1500, 2)), rng.normal(0.5, 0.01, (1500, 2)), np.full((200, 2), 0.5)]), 3)
    seeds = spark.createDataFrame([(i % 2500, *map(float, c)) for i, c in enumerate(crowd)], "centroid_id int, cx double, cy double")
    points = spark.createDataFrame([tuple(map(float, p)) for p in at] + [(float("nan"), 0.5)], "x double, y double")
    grid = spatial.build_grid(points, target=32)
    copies = spatial.candidate_copies(grid, seeds)
    crowded = spatial.crowded_groups(copies)
    blocks = spatial.candidate_blocks(copies, crowded).groupBy("grp", "block").count().agg(F.max("count")).first()[0]
    assert crowded.count() and blocks <= 400
    # Far-off groups do not get a copy of the whole crowd.
    assert copies.count() < 3000 * grid.salts.sum() * 0.7
    whole = spatial.spatial_labels(spatial.index_points(points, grid, cache=False), copies).collect()
    plain = km.label_with_seeds(points, seeds).collect()
    assert_same_rows(whole, [tuple(r) for r in plain], digits=9)
    monkeypatch.setattr(spatial, "TARGET_POINTS_PER_CELL", 32)
    sums = [km.fit_table(points, seeds, iterations=1, max_broadcast=n).collect() for n in (0, 10_000)]
    assert_same_rows(sums[0], [tuple(r) for r in sums[1]], digits=9)


def test_every_core_gets_the_same_number_of_strips(spark):
    cores = spark.sparkContext.defaultParallelism
    points = spark.range(0, 1000, 1, cores + 1).select(F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    assert km.by_position(points).rdd.getNumPartitions() == 2 * cores


def test_rounds_bring_sums_to_the_driver_in_columns(spark, monkeypatch):
    def row_by_row(self):
        raise AssertionError("rows are turned into Python objects one by one without the Arrow setting")

    monkeypatch.setattr(type(spark.range(1)), "toPandas", row_by_row)
    assert centroids(spark, iterations=2) == {10: 2.0, 20: 6.0}
    monkeypatch.setattr(km, "_DIRECT_PARTIAL_ROWS", 0)
    assert centroids(spark, iterations=2) == {10: 2.0, 20: 6.0}
