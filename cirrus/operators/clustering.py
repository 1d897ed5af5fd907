"""Seeded k-means over tower points (Lloyd's algorithm with a fixed number of rounds).

A round assigns every point to its nearest centroid and replaces the centroids by
the mean of their points; ids that receive no point vanish for good, and seeds
sharing an id merge after the first round. After the last update every point is
assigned once more. There is no convergence test.

The points are range-partitioned by position and cached once; each round is one
Spark job that returns only per-centroid sums, so the centroids, whose number is
checked before they are broadcast, are the only data on the driver. Centroid sets
above the broadcast bound run on the spatial cell join instead
(``cirrus.operators.spatial``), where the centroid table stays distributed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.operators import spatial
from cirrus.operators.nearest import MAX_BROADCAST_CENTROIDS, Centroids, TooManyCentroids, cluster_partials, label_points, share
from cirrus.session import checkpoint_root

log = logging.getLogger(__name__)


@dataclass
class RoundStats:
    """Outcome of one assignment: clusters with points and total squared distance."""

    round: int
    clusters: int
    sse: float | None


@dataclass
class Fit:
    centroids: Centroids
    history: list[RoundStats] = field(default_factory=list)


def by_position(points: DataFrame) -> DataFrame:
    """Points (x, y) range-partitioned by position.

    Each task then holds a strip of the area in order, so that points searched for
    together lie close to each other; a random tie-break spreads even a single crowded
    position over several tasks. Every core gets the same number of partitions, so that
    none of them waits while a last few are searched.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    pts = points.select("x", "y")
    parts = cores * math.ceil(max(1, pts.rdd.getNumPartitions()) / cores)
    return pts.repartitionByRange(parts, "x", "y", F.rand(seed=17)).sortWithinPartitions("x")


def prepare_points(points: DataFrame) -> DataFrame:
    """Points (x, y) in order of position, cached for repeated rounds."""
    return by_position(points).persist(StorageLevel.MEMORY_AND_DISK)


# Per-task partial rows gathered directly when tasks x centroids stays below this.
_DIRECT_PARTIAL_ROWS = 1_000_000


def _added_up(partials: pd.DataFrame) -> pd.DataFrame:
    """Per-task partial rows as one row per centroid; a NaN coordinate makes its sum NaN, a missing sse counts for nothing."""
    ids, slot = np.unique(partials["centroid_id"].to_numpy(), return_inverse=True)
    sums = {
        name: np.bincount(slot, partials[column].to_numpy(np.float64), len(ids))
        for name, column in (("n", "n"), ("sx", "sum_x"), ("sy", "sum_y"))
    }
    known = partials["sse"].notna().to_numpy()
    sse = np.bincount(slot[known], partials["sse"].to_numpy(np.float64)[known], len(ids)).astype(np.float64)
    sse[np.bincount(slot[known], minlength=len(ids)) == 0] = np.nan
    return pd.DataFrame({"centroid_id": ids, **sums, "sse": sse})


def _update(points: DataFrame, centroids: Centroids, round_no: int) -> tuple[Centroids, RoundStats]:
    shared = share(points.sparkSession, centroids)
    try:
        partials = cluster_partials(points, centroids, shared)
        if points.rdd.getNumPartitions() * (len(centroids) + 1) <= _DIRECT_PARTIAL_ROWS:
            # Few enough rows: add the per-task partials up on the driver, saving a shuffle stage.
            sums = _added_up(partials.toArrow().to_pandas())
        else:
            sums = (
                partials.groupBy("centroid_id")
                .agg(F.sum("n").alias("n"), F.sum("sum_x").alias("sx"), F.sum("sum_y").alias("sy"), F.sum("sse").alias("sse"))
                .toArrow()
                .to_pandas()
            )
    finally:
        # The round's job has run; executors and the driver can drop this centroid set.
        shared.destroy()
    sums = sums[sums["n"] > 0]
    n = sums["n"].to_numpy(dtype=np.float64)
    new = Centroids.of(sums["centroid_id"].to_numpy(), sums["sx"].to_numpy() / n, sums["sy"].to_numpy() / n)
    sse = sums["sse"].dropna()
    stats = RoundStats(round_no, int(len(sums)), float(sse.sum()) if len(sse) else None)
    return new, stats


def fit_centroids(points: DataFrame, seeds: Centroids, iterations: int = 10, cached: bool = False) -> Fit:
    """Centroids after ``iterations`` rounds from ``seeds``, with per-round statistics.

    ``history[r-1]`` describes assignment r, which used the centroids after r-1 updates.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    pts = points if cached else prepare_points(points)
    try:
        current = seeds
        history: list[RoundStats] = []
        for r in range(1, iterations + 1):
            current, stats = _update(pts, current, r)
            history.append(stats)
            log.info("round %d: %d clusters, sse %s", r, stats.clusters, stats.sse)
        return Fit(current, history)
    finally:
        if not cached:
            pts.unpersist()


def final_round_stats(points: DataFrame, centroids: Centroids, round_no: int) -> RoundStats:
    """Statistics of the labelling assignment against the final centroids."""
    return _update(points, centroids, round_no)[1]


def assign_nearest(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Each point (x, y) labelled with its nearest centroid's id (-1 without one)."""
    return label_points(points, centroids).select("x", "y", "centroid_id")


def with_distance(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Each point with its nearest centroid's id and the planar distance to it."""
    return label_points(points, centroids)


def cluster_sums(assigned: DataFrame) -> DataFrame:
    """Per centroid id: sums of point coordinates and the point count."""
    return assigned.groupBy("centroid_id").agg(
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.count(F.lit(1)).alias("n")
    )


def update_centroids(assigned: DataFrame) -> DataFrame:
    """New centroids: the mean x and y of each id's assigned points."""
    return cluster_sums(assigned).select(
        "centroid_id", (F.col("sum_x") / F.col("n")).alias("cx"), (F.col("sum_y") / F.col("n")).alias("cy")
    )


def project_assignments(assigned: DataFrame) -> DataFrame:
    """Labelled points as (centroid_id, x, y), the point's own coordinates."""
    return assigned.select("centroid_id", "x", "y")


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Per final cluster: number of points and their mean position."""
    return clustered.groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("cx"), F.avg("y").alias("cy")
    )


def format_cluster_lines(clustered: DataFrame) -> DataFrame:
    """Printed form of labelled points, one '(id,x y)' line per point."""
    return clustered.select(
        F.concat(
            F.lit("("), F.col("centroid_id").cast("string"), F.lit(","),
            F.col("x").cast("string"), F.lit(" "), F.col("y").cast("string"), F.lit(")"),
        ).alias("line")
    )


def _broadcastable(seeds: DataFrame, max_broadcast: int) -> Centroids | None:
    try:
        return Centroids.collect(seeds, limit=max_broadcast)
    except TooManyCentroids:
        return None


@dataclass
class SpatialFit:
    centroids: DataFrame
    history: list[RoundStats]
    grid: spatial.CellGrid
    indexed: DataFrame


def fit_spatial(points: DataFrame, seeds: DataFrame, iterations: int = 10) -> SpatialFit:
    """Lloyd rounds with centroids kept as a table, for centroid sets too large to broadcast.

    Each round pairs point cells with the centroids that can win there (see
    ``cirrus.operators.spatial``), sums per centroid id, and checkpoints the new
    centroid table in the shared checkpoint folder, so no round depends on the
    lineage of the previous ones.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    checkpoint_root(points.sparkSession)
    grid = spatial.build_grid(points)
    indexed = spatial.index_points(points, grid)
    current = seeds.select("centroid_id", "cx", "cy")
    history: list[RoundStats] = []
    for r in range(1, iterations + 1):
        sums = (
            spatial.spatial_partials(indexed, spatial.candidate_copies(grid, current))
            .groupBy("centroid_id")
            .agg(F.sum("n").alias("n"), F.sum("sum_x").alias("sx"), F.sum("sum_y").alias("sy"), F.sum("sse").alias("sse"))
            .where(F.col("n") > 0)
            .checkpoint()
        )
        row = sums.agg(F.count(F.lit(1)).alias("k"), F.sum("sse").alias("sse")).first()
        history.append(RoundStats(r, int(row.k), None if row.sse is None else float(row.sse)))
        current = sums.select(
            "centroid_id", (F.col("sx") / F.col("n")).alias("cx"), (F.col("sy") / F.col("n")).alias("cy")
        )
    return SpatialFit(current, history, grid, indexed)


def spatial_round_stats(fit: SpatialFit, round_no: int) -> RoundStats:
    """Statistics of the labelling assignment against the final centroids of a spatial fit."""
    sums = spatial.spatial_partials(fit.indexed, spatial.candidate_copies(fit.grid, fit.centroids))
    row = sums.groupBy("centroid_id").agg(F.sum("sse").alias("sse")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("sse").alias("sse")
    ).first()
    return RoundStats(round_no, int(row.k), None if row.sse is None else float(row.sse))


def cell_cluster(
    points: DataFrame,
    seeds: DataFrame,
    iterations: int = 10,
    max_broadcast: int = MAX_BROADCAST_CENTROIDS,
    sink: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Flagship clustering: (centroid_id, x, y) for every point after ``iterations`` rounds.

    ``seeds`` is a (centroid_id, cx, cy) table, already filtered and capped. Up to
    ``max_broadcast`` seeds, centroids are broadcast to the cached points; beyond it
    the rounds run on the spatial cell join. When ``sink`` is given it consumes the
    labelled points while they are still cached (for example a writer); otherwise
    the returned DataFrame reads the points again from their source.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    start = _broadcastable(seeds, max_broadcast)
    if start is None:
        fit = fit_spatial(points, seeds, iterations)
        labels = project_assignments(spatial.spatial_labels(fit.indexed, spatial.candidate_copies(fit.grid, fit.centroids)))
        cached = fit.indexed
    else:
        cached = prepare_points(points)
        try:
            fit = fit_centroids(cached, start, iterations, cached=True)
        except BaseException:
            cached.unpersist()
            raise
        labels = project_assignments(assign_nearest(cached, fit.centroids))
    if sink is not None:
        try:
            sink(labels)
        finally:
            cached.unpersist()
    else:
        cached.unpersist()
    return labels


def cost_by_round(
    points: DataFrame,
    seeds: DataFrame,
    iterations: int = 10,
    max_broadcast: int = MAX_BROADCAST_CENTROIDS,
    cached: bool = False,
) -> list[RoundStats]:
    """Clusters and total squared distance of each of the iterations + 1 assignments.

    ``cached`` says that ``points`` come from ``prepare_points`` and stay cached for the caller.
    """
    start = _broadcastable(seeds, max_broadcast)
    if start is None:
        fit = fit_spatial(points, seeds, iterations)
        try:
            return fit.history + [spatial_round_stats(fit, iterations + 1)]
        finally:
            fit.indexed.unpersist()
    pts = points if cached else prepare_points(points)
    try:
        fit = fit_centroids(pts, start, iterations, cached=True)
        return fit.history + [final_round_stats(pts, fit.centroids, iterations + 1)]
    finally:
        if not cached:
            pts.unpersist()


@dataclass
class CapCost:
    """Outcome of clustering with at most ``k`` seeds (0 for no cap)."""

    k: int
    seeds: int
    clusters: int
    sse: float


def cost_by_cap(points: DataFrame, seeds: DataFrame, caps: Sequence[int], iterations: int = 10) -> list[CapCost]:
    """Final clusters and total squared distance for several seed caps, and without a cap.

    A cap keeps the first seeds in ascending (centroid_id, cx, cy). Caps that keep every
    seed repeat the run without a cap, so that run is made once for all of them. All runs
    share the cached points.
    """
    total = seeds.count()
    runs: dict[int, RoundStats] = {}
    found = []
    pts = prepare_points(points)
    try:
        for k in [*caps, 0]:
            used = min(k or total, total)
            if used not in runs:
                kept = seeds if used == total else seeds.orderBy("centroid_id", "cx", "cy").limit(used)
                runs[used] = cost_by_round(pts, kept, iterations, cached=True)[-1]
            found.append(CapCost(k, used, runs[used].clusters, runs[used].sse or 0.0))
    finally:
        pts.unpersist()
    return found


def label_with_seeds(points: DataFrame, seeds: DataFrame, max_broadcast: int = MAX_BROADCAST_CENTROIDS) -> DataFrame:
    """Each point with its nearest seed id and distance, by broadcast or by the spatial cell join.

    Points are brought in order of position first: among scattered points the search meets
    more seeds per point, the more seeds there are.
    """
    start = _broadcastable(seeds, max_broadcast)
    if start is not None:
        return label_points(by_position(points), start)
    checkpoint_root(points.sparkSession)
    grid = spatial.build_grid(points)
    indexed = spatial.index_points(points, grid, cache=False)
    return spatial.spatial_labels(indexed, spatial.candidate_copies(grid, seeds))


def fit_table(points: DataFrame, seeds: DataFrame, iterations: int = 10, max_broadcast: int = MAX_BROADCAST_CENTROIDS) -> DataFrame:
    """Final centroids (centroid_id, cx, cy) after ``iterations`` rounds, by either strategy."""
    start = _broadcastable(seeds, max_broadcast)
    if start is None:
        fit = fit_spatial(points, seeds, iterations)
        fit.indexed.unpersist()
        return fit.centroids
    return fit_centroids(points, start, iterations).centroids.to_frame(points.sparkSession)


def format_points(points: DataFrame) -> DataFrame:
    """Printed form of points, one 'x y' line each."""
    return points.select(F.concat_ws(" ", F.col("x").cast("string"), F.col("y").cast("string")).alias("line"))


def format_centroids(centroids: DataFrame) -> DataFrame:
    """Printed form of centroids, one 'id x y' line each."""
    return centroids.select(
        F.concat_ws(" ", F.col("centroid_id").cast("string"), F.col("cx").cast("string"), F.col("cy").cast("string")).alias("line")
    )
