"""Nearest-centroid assignment against a broadcast set of centroids.

Points stay where they are: each task receives the centroids once (a broadcast
variable of NumPy arrays) and scans its points in large batches, comparing each group of
close points with the centroids that can win there. No step shuffles points.

Rules: planar distance sqrt((x-cx)^2 + (y-cy)^2) on the raw coordinates; the
smallest distance wins and equal distances go to the lowest id; a distance that
is NaN, infinite or not below the largest double never wins; a point that no
centroid wins gets id -1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Upper bound on the centroids a single broadcast may carry (24 bytes each).
MAX_BROADCAST_CENTROIDS = 2_000_000
# Distances are evaluated for at most this many point-centroid pairs at once.
_PAIRS_PER_BLOCK = 2_000_000
_DOUBLE_MAX = np.finfo(np.float64).max
# Point-centroid pairs that are compared sooner than split further, and points too few to split.
_FEW_PAIRS = 30_000
_LEAST_SPLIT = 16
# Points that are searched for together: pruning pays off the more, the closer they lie.
ROWS_AT_ONCE = 500_000


class TooManyCentroids(ValueError):
    """Raised when a centroid set exceeds the broadcast bound."""


@dataclass(frozen=True)
class Centroids:
    """Centroids sorted by (id, x, y), so the first minimum is the lowest id."""

    ids: np.ndarray
    xs: np.ndarray
    ys: np.ndarray

    @staticmethod
    def of(ids, xs, ys) -> "Centroids":
        ids = np.asarray(ids, dtype=np.int64)
        xs = np.asarray(xs, dtype=np.float64)
        ys = np.asarray(ys, dtype=np.float64)
        order = np.lexsort((ys, xs, ids))
        return Centroids(ids[order], xs[order], ys[order])

    @staticmethod
    def collect(df: DataFrame, limit: int = MAX_BROADCAST_CENTROIDS) -> "Centroids":
        """Bring a centroid table (centroid_id, cx, cy) to the driver after checking its size."""
        rows = df.select("centroid_id", "cx", "cy").limit(limit + 1).toArrow().to_pandas()
        if len(rows) > limit:
            raise TooManyCentroids(f"more than {limit} centroids; cap them with k")
        rows = rows.dropna(subset=["centroid_id"])
        return Centroids.of(rows["centroid_id"].to_numpy(), rows["cx"].to_numpy(), rows["cy"].to_numpy())

    def __len__(self) -> int:
        return len(self.ids)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        pdf = pd.DataFrame({"centroid_id": self.ids.astype("int32"), "cx": self.xs, "cy": self.ys})
        return spark.createDataFrame(pdf, CENTROID_SCHEMA)


CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("centroid_id", T.IntegerType()),
        T.StructField("cx", T.DoubleType()),
        T.StructField("cy", T.DoubleType()),
    ]
)


def _brute(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the winning centroid (-1 if none) and its distance, comparing all pairs."""
    n, k = len(x), len(cx)
    index = np.full(n, -1, dtype=np.int64)
    dist = np.full(n, np.nan)
    if k == 0 or n == 0:
        return index, dist
    step = max(1, _PAIRS_PER_BLOCK // k)
    for start in range(0, n, step):
        stop = min(n, start + step)
        d = x[start:stop, None] - cx
        dy = y[start:stop, None] - cy
        d *= d
        dy *= dy
        d += dy
        np.sqrt(d, out=d)
        rows = np.arange(stop - start)
        j = np.argmin(d, axis=1)
        if np.isnan(d[rows, j]).any():
            # A NaN comes first in argmin, but never wins.
            d[np.isnan(d)] = np.inf
            j = np.argmin(d, axis=1)
        best = d[rows, j]
        won = best < _DOUBLE_MAX
        index[start:stop] = np.where(won, j, -1)
        dist[start:stop] = np.where(won, best, np.nan)
    return index, dist


def _pruned(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact nearest centroid for finite points and centroids, comparing each point only with centroids near it.

    The points' bounding box is halved again and again. A half keeps only the centroids
    whose least distance to its box is not above the smallest greatest distance of any of
    them, so every possible winner and tie stays. Once few pairs are left, they are compared
    by the same formula and tie rule as in the full comparison. The work per point hardly
    depends on the number of centroids, however points and centroids crowd.
    """
    index = np.full(len(x), -1, dtype=np.int64)
    dist = np.full(len(x), np.nan)
    waiting = [(np.arange(len(x)), x, y, np.arange(len(cx)), cx, cy)]
    while waiting:
        rows, px, py, rivals, qx, qy = waiting.pop()
        x0, x1, y0, y1 = px.min(), px.max(), py.min(), py.max()
        left, right, below, above = qx - x0, x1 - qx, qy - y0, y1 - qy
        farthest = np.maximum(left, right) ** 2 + np.maximum(below, above) ** 2
        least = np.minimum(np.minimum(left, right), 0.0) ** 2 + np.minimum(np.minimum(below, above), 0.0) ** 2
        near = np.nonzero(least <= farthest.min() * (1 + 1e-9) + 1e-300)[0]
        rivals, qx, qy = rivals[near], qx[near], qy[near]
        if len(rows) > _LEAST_SPLIT and len(rivals) > 1 and len(rows) * len(rivals) > _FEW_PAIRS:
            along, low, high = (px, x0, x1) if x1 - x0 > y1 - y0 else (py, y0, y1)
            first = along <= low + (high - low) / 2
            if not first.all():
                waiting += [(rows[half], px[half], py[half], rivals, qx, qy) for half in (np.nonzero(first)[0], np.nonzero(~first)[0])]
                continue
        j, dist[rows] = _brute(px, py, qx, qy)
        index[rows] = np.where(j >= 0, rivals[j], -1)
    return index, dist


@dataclass(frozen=True)
class Prepared:
    """Positions in a centroid set of those that can win, found once and reused for every batch."""

    usable: np.ndarray


def prepare(c: Centroids) -> Prepared:
    """Set aside centroids with a non-finite coordinate and those at the position of one with a lower id."""
    usable = np.nonzero(np.isfinite(c.xs) & np.isfinite(c.ys))[0]
    order = usable[np.lexsort((c.ys[usable], c.xs[usable]))]
    moved = (np.diff(c.xs[order]) != 0) | (np.diff(c.ys[order]) != 0)
    return Prepared(np.sort(order[np.append(True, moved)[: len(order)]]))


def nearest(x: np.ndarray, y: np.ndarray, c: Centroids, prepared: Prepared | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``c`` of each point's nearest centroid (-1 if none wins) and its distance.

    Few pairs are compared in full. Otherwise centroids that can never win are set aside, as
    are points with a non-finite coordinate, which no centroid wins.
    """
    if len(c) * len(x) <= _FEW_PAIRS:
        return _brute(x, y, c.xs, c.ys)
    usable = (prepared or prepare(c)).usable
    index = np.full(len(x), -1, dtype=np.int64)
    dist = np.full(len(x), np.nan)
    finite = np.nonzero(np.isfinite(x) & np.isfinite(y))[0]
    if len(usable) and len(finite):
        j, dist[finite] = _pruned(x[finite], y[finite], c.xs[usable], c.ys[usable])
        index[finite] = np.where(j >= 0, usable[j], -1)
    return index, dist


LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("centroid_id", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("centroid_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum_x", T.DoubleType()),
        T.StructField("sum_y", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
    ]
)


def share(spark: SparkSession, centroids: Centroids):
    """Broadcast variable carrying the centroids, prepared for the search, to every task."""
    return spark.sparkContext.broadcast((centroids, prepare(centroids)))


def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together to about ``ROWS_AT_ONCE`` rows."""
    waiting: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= ROWS_AT_ONCE:
            yield pd.concat(waiting, ignore_index=True)
            waiting, rows = [], 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def label_points(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Each point (x, y) with its nearest centroid id and the distance to it."""
    shared = share(points.sparkSession, centroids)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c, ready = shared.value
        for batch in joined(batches):
            x = batch["x"].to_numpy(dtype=np.float64)
            y = batch["y"].to_numpy(dtype=np.float64)
            j, d = nearest(x, y, c, ready)
            ids = np.append(c.ids, -1)[j].astype("int32")
            yield pd.DataFrame({"x": x, "y": y, "centroid_id": ids, "distance": d})

    return points.select("x", "y").mapInPandas(label, LABELLED_SCHEMA)


def cluster_partials(points: DataFrame, centroids: Centroids, shared=None) -> DataFrame:
    """Per task and centroid id: assigned point count, coordinate sums and squared distances.

    Only one row per (task, id) leaves Python, so a round of Lloyd's algorithm moves
    k rows per task instead of one row per point. ``sse`` is null for id -1.
    ``shared`` may pass a broadcast made with ``share`` so the caller can release it.
    """
    shared = shared if shared is not None else share(points.sparkSession, centroids)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c, ready = shared.value
        k = len(c)
        n = np.zeros(k + 1, dtype=np.int64)
        sx = np.zeros(k + 1)
        sy = np.zeros(k + 1)
        se = np.zeros(k + 1)
        for batch in joined(batches):
            x = batch["x"].to_numpy(dtype=np.float64)
            y = batch["y"].to_numpy(dtype=np.float64)
            j, d = nearest(x, y, c, ready)
            slot = np.where(j >= 0, j, k)
            n += np.bincount(slot, minlength=k + 1)
            sx += np.bincount(slot, weights=x, minlength=k + 1)
            sy += np.bincount(slot, weights=y, minlength=k + 1)
            se += np.bincount(slot, weights=np.where(j >= 0, d * d, 0.0), minlength=k + 1)
        ids = np.append(c.ids, -1)
        se[k] = np.nan
        used = n > 0
        yield pd.DataFrame(
            {
                "centroid_id": ids[used].astype("int32"),
                "n": n[used],
                "sum_x": sx[used],
                "sum_y": sy[used],
                "sse": se[used],
            }
        )

    return points.select("x", "y").mapInPandas(partials, PARTIAL_SCHEMA)
