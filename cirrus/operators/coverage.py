"""Extent of clusters: convex hulls and the share of points near the centroid."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cirrus.operators import clustering as km
from cirrus.operators.nearest import joined

# Passes over all clusters at once, before what is left of them is gone through point by point.
PASSES = 12


def _lower(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions of the corners on the lower hull of every cluster, from distinct points in order of label, x and y."""
    def bent(a, b, c):
        """Whether ``b`` lies on or above the line from ``a`` to ``c``, which makes it no corner."""
        return (x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (x[c] - x[a]) <= 0

    kept = np.arange(len(x))
    for _ in range(PASSES):
        a, b, c = kept[:-2], kept[1:-1], kept[2:]
        inner = np.nonzero((label[a] == label[c]) & bent(a, b, c))[0] + 1
        if not len(inner):
            return kept
        kept = np.delete(kept, inner)
    corners: list[int] = []
    for i in kept.tolist():
        while len(corners) > 1 and label[corners[-2]] == label[i] and bent(*corners[-2:], i):
            corners.pop()
        corners.append(i)
    return np.array(corners)


def convex_hulls(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label, x and y of the corners of every cluster's convex hull: by label, counter-clockwise.

    A line has two corners, its ends, and a single position one.
    """
    order = np.lexsort((y, x, label))
    label, x, y = label[order], x[order], y[order]
    new = np.append(True, (np.diff(label) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0))[: len(x)]
    label, x, y = label[new], x[new], y[new]
    starts = np.append(True, np.diff(label) != 0)[: len(x)]
    ends = np.append(starts[1:], True)[: len(x)]
    lower = _lower(label, x, y)
    upper = len(x) - 1 - _lower(label[::-1], x[::-1], y[::-1])
    # Each side leaves its last point to the other, except for a single one.
    around = np.concatenate([lower[~ends[lower] | starts[lower]], upper[~starts[upper]]])
    around = around[np.argsort(label[around], kind="stable")]
    return label[around], x[around], y[around]


def hull_areas(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Area inside the corners of every hull, in order of label."""
    _, first, hull, size = np.unique(label, return_index=True, return_inverse=True, return_counts=True)
    # Measured from the first corner, so that far-off places lose no digits.
    x, y = x - x[first][hull], y - y[first][hull]
    following = np.arange(1, len(x) + 1)
    following[first + size - 1] = first
    return np.abs(np.bincount(hull, x * y[following] - y * x[following], len(first))) / 2


def convex_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Corners of the convex hull, counter-clockwise; the two ends of a line, or one point."""
    return np.column_stack(convex_hulls(np.zeros(len(x), dtype=np.int64), x, y)[1:])


def hull_area(corners: np.ndarray) -> float:
    """Area inside corners in order."""
    return float(hull_areas(np.zeros(len(corners), dtype=np.int64), *corners.T)[0])


def _outlined(rows: pd.DataFrame) -> pd.DataFrame:
    """Points ``(centroid_id, x, y, n, near)`` cut down to the corners of clusters, with the counts beside the first."""
    ids, cluster = np.unique(rows["centroid_id"].to_numpy(), return_inverse=True)
    corner, x, y = convex_hulls(cluster, rows["x"].to_numpy(), rows["y"].to_numpy())
    first = np.append(True, np.diff(corner) != 0)[: len(corner)]
    counts = {}
    for name in ("n", "near"):
        counts[name] = np.zeros(len(corner), dtype=np.int64)
        counts[name][first] = np.bincount(cluster, rows[name].to_numpy(), len(ids)).astype(np.int64)
    return pd.DataFrame({"centroid_id": ids[corner], "x": x, "y": y, **counts})


def cluster_extents(labelled: DataFrame, radius: float) -> DataFrame:
    """``(centroid_id, n, area, share)`` of clusters, from their points ``(centroid_id, x, y, distance)``.

    Every task reduces its part of a cluster to two counts and the corners of its hull, and
    only these are brought together, so a cluster may hold any number of points. The hulls
    of all clusters in a task are worked out at once, so there may be any number of them.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in joined(batches):
            yield _outlined(rows.assign(n=1, near=rows["distance"] <= radius))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in joined(batches):
            held = _outlined(rows if held is None else pd.concat([held, rows]))
        if held is not None and len(held):
            area = hull_areas(held["centroid_id"].to_numpy(), held["x"].to_numpy(), held["y"].to_numpy())
            found = held[held["n"] > 0]
            yield pd.DataFrame({"centroid_id": found["centroid_id"], "n": found["n"], "area": area, "share": found["near"] / found["n"]})

    columns = ["centroid_id", "x", "y", "distance"]
    found = labelled.select(*columns).mapInPandas(parts, "centroid_id int, x double, y double, n long, near long")
    return found.repartition("centroid_id").mapInPandas(merged, "centroid_id int, n long, area double, share double")


def cluster_coverage(points: DataFrame, seeds: DataFrame, radius: float, iterations: int = 10) -> DataFrame:
    """``(centroid_id, cx, cy, n, area, share)`` of every cluster after ``iterations`` rounds.

    ``area`` is that of the convex hull of its points, and ``share`` the part of them within
    ``radius`` of the centroid that they were assigned to. Without seeds all points form the
    cluster -1 around their mean. Coordinates must be finite.
    """
    centroids = km.fit_table(points, seeds, iterations)
    extents = cluster_extents(km.label_with_seeds(points, centroids), radius)
    return centroids.join(extents, "centroid_id").select("centroid_id", "cx", "cy", "n", "area", "share")
