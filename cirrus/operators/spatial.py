"""Exact nearest-centroid assignment for centroid sets too large to broadcast.

Points are cut into cells that each hold a bounded share of the points: vertical
strips at approximate x quantiles, each strip cut at approximate y quantiles of
its own points. Cells follow the density, so a crowded city centre gets many
small cells. A cell that still holds too many points (for example one repeated
position) is split further by a salt.

For a round, every centroid is copied only to the cells where it can win:

- one representative centroid per cell gives, for each cell of points, a reach
  R = (distance from the cell centre to the nearest representative) + (half the
  cell diagonal); every point of the cell has some centroid within R, so its
  nearest centroid, and any tie, lies in the cell's rectangle grown by R;
- each centroid is joined to the cells whose grown rectangle contains it, through
  a small table pairing cells with the cells their grown rectangles overlap;
- of these, only centroids whose least distance to the cell is not above the smallest
  greatest distance of any of them are copied, so that a far-off crowd of centroids
  sends fewer of them.

Each (cell, salt) group then holds a bounded number of points and the few
centroids that can win, and is solved exactly in NumPy with the same distance
formula and tie rule as the broadcast search. A group with more than
``MAX_CANDIDATES`` centroids is solved in blocks of them, each in a task of its
own, and the winners of the blocks are merged per position. Points never leave their cached
cell partitioning; only centroid copies are shuffled. The driver holds per-cell
arrays whose length is bounded by the chosen number of cells, never points or
centroids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.operators.nearest import LABELLED_SCHEMA, PARTIAL_SCHEMA, Centroids, nearest

# Points per cell aimed at, and the most cells the grid may have.
TARGET_POINTS_PER_CELL = 200_000
MAX_CELLS = 1_000_000
# Centroids that one task compares its points with.
MAX_CANDIDATES = 500_000
# Most tasks that the indexed points are spread over.
MAX_PARTITIONS = 50_000
_SALT_SPAN = 1 << 20


@dataclass
class CellGrid:
    """Strip bounds in x and per-strip bounds in y, with per-cell rectangles and salts."""

    xb: np.ndarray
    yb: np.ndarray
    bbox: tuple[float, float, float, float]
    salts: np.ndarray
    filled: np.ndarray | None = None
    _shared: object = None

    def shared(self, spark: SparkSession):
        """One broadcast of the grid arrays, made on first use and reused by every round."""
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast((self.xb, self.yb, self.bbox, self.salts))
        return self._shared

    @property
    def strips(self) -> int:
        return len(self.xb) + 1

    @property
    def blocks(self) -> int:
        return self.yb.shape[1] + 1

    def cell_of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        xi = np.searchsorted(self.xb, x, side="right")
        yi = np.zeros(len(x), dtype=np.int64)
        for strip in np.unique(xi):
            rows = xi == strip
            yi[rows] = np.searchsorted(self.yb[strip], y[rows], side="right")
        return xi.astype(np.int64) * self.blocks + yi

    def rectangles(self, clamp: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """x0, x1, y0, y1 of every cell; outer edges are the points' box or infinite."""
        lo_x, hi_x, lo_y, hi_y = self.bbox if clamp else (-np.inf, np.inf, -np.inf, np.inf)
        xe = np.concatenate([[lo_x], self.xb, [hi_x]])
        x0 = np.repeat(xe[:-1], self.blocks)
        x1 = np.repeat(xe[1:], self.blocks)
        ye = np.concatenate([np.full((self.strips, 1), lo_y), self.yb, np.full((self.strips, 1), hi_y)], axis=1)
        y0 = ye[:, :-1].reshape(-1)
        y1 = ye[:, 1:].reshape(-1)
        if clamp:
            x0, x1 = np.clip(x0, lo_x, hi_x), np.clip(x1, lo_x, hi_x)
            y0, y1 = np.clip(y0, lo_y, hi_y), np.clip(y1, lo_y, hi_y)
        return x0, x1, y0, y1


CELL_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("cell", T.LongType())])


def _with_cells(df: DataFrame, spark: SparkSession, grid: CellGrid, xcol: str, ycol: str, schema: T.StructType) -> DataFrame:
    shared = grid.shared(spark)

    def assign(batches):
        g = CellGrid(*shared.value)
        for batch in batches:
            batch["cell"] = g.cell_of(batch[xcol].to_numpy(np.float64), batch[ycol].to_numpy(np.float64))
            yield batch

    return df.mapInPandas(assign, schema)


def _quantiles(values: list[float]) -> np.ndarray:
    return np.asarray(sorted(v for v in values if v is not None and not math.isnan(v)), dtype=np.float64)


def _is_finite(column: str) -> Column:
    """False for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def build_grid(points: DataFrame, target: int = TARGET_POINTS_PER_CELL, max_cells: int = MAX_CELLS) -> CellGrid:
    """Cell grid for ``points`` (x, y) from approximate quantiles and per-cell counts."""
    spark = points.sparkSession
    finite = points.where(_is_finite("x") & _is_finite("y"))
    s = finite.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"),
    ).first()
    n = int(s.n or 0)
    bbox = (float(s.x0 or 0.0), float(s.x1 or 0.0), float(s.y0 or 0.0), float(s.y1 or 0.0))
    cells = max(1, min(max_cells, math.ceil(n / target)))
    strips = max(1, math.isqrt(cells))
    blocks = max(1, math.ceil(cells / strips))
    xq = [i / strips for i in range(1, strips)]
    xb = _quantiles(finite.agg(F.percentile_approx("x", xq, 10000)).first()[0]) if xq else np.zeros(0)
    xb = np.maximum.accumulate(xb) if len(xb) else xb
    grid = CellGrid(xb, np.zeros((len(xb) + 1, 0)), bbox, np.ones(len(xb) + 1, dtype=np.int64))
    yb = np.zeros((len(xb) + 1, blocks - 1))
    if blocks > 1:
        striped = _with_cells(finite.select("x", "y"), spark, grid, "x", "y", CELL_SCHEMA)
        yq = [j / blocks for j in range(1, blocks)]
        rows = striped.groupBy("cell").agg(F.percentile_approx("y", yq, 10000).alias("q")).collect()
        fill = np.full(blocks - 1, bbox[3])
        for r in rows:
            q = _quantiles(r.q)
            yb[int(r.cell)] = q if len(q) == blocks - 1 else fill
    grid = CellGrid(xb, yb, bbox, np.ones((len(xb) + 1) * blocks, dtype=np.int64))
    counts = _with_cells(points.select("x", "y"), spark, grid, "x", "y", CELL_SCHEMA).groupBy("cell").count().collect()
    salts = np.ones((len(xb) + 1) * blocks, dtype=np.int64)
    for r in counts:
        if r["count"] > 2 * target:
            salts[int(r.cell)] = min(_SALT_SPAN - 1, math.ceil(r["count"] / target))
    filled = np.zeros(len(salts), dtype=bool)
    for r in counts:
        filled[int(r.cell)] = True
    # A new grid, so the broadcast made for counting (with unit salts) is not reused.
    return CellGrid(xb, yb, bbox, salts, filled)


GROUPED_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("grp", T.LongType())])


def index_points(points: DataFrame, grid: CellGrid, cache: bool = True) -> DataFrame:
    """Points with their (cell, salt) group, hash-partitioned and sorted by group, cached unless asked not to."""
    spark = points.sparkSession
    shared = grid.shared(spark)

    def assign(batches):
        g = CellGrid(*shared.value)
        seen = 0
        for batch in batches:
            x = batch["x"].to_numpy(np.float64)
            y = batch["y"].to_numpy(np.float64)
            cell = g.cell_of(x, y)
            salt = (np.arange(seen, seen + len(x)) % g.salts[cell]).astype(np.int64)
            seen += len(x)
            yield pd.DataFrame({"x": x, "y": y, "grp": cell * _SALT_SPAN + salt})

    groups = int(grid.salts.sum())
    parts = max(spark.sparkContext.defaultParallelism, min(groups, MAX_PARTITIONS))
    indexed = points.select("x", "y").mapInPandas(assign, GROUPED_SCHEMA).repartition(parts, "grp").sortWithinPartitions("grp")
    return indexed.persist(StorageLevel.MEMORY_AND_DISK) if cache else indexed


def candidate_copies(grid: CellGrid, centroids: DataFrame) -> DataFrame | None:
    """Copies (grp, centroid_id, cx, cy) of every centroid for each group where it can win.

    Returns None when there is no centroid with finite coordinates.
    """
    spark = centroids.sparkSession
    placed = _with_cells(
        centroids.select("centroid_id", "cx", "cy").where(_is_finite("cx") & _is_finite("cy")).distinct(),
        spark, grid, "cx", "cy",
        T.StructType(CENTROID_FIELDS + [T.StructField("cell", T.LongType())]),
    )
    reps = placed.groupBy("cell").agg(F.first("cx").alias("rx"), F.first("cy").alias("ry")).toPandas()
    if reps.empty:
        return None
    tx0, tx1, ty0, ty1 = grid.rectangles(clamp=True)
    centres = Centroids.of(np.arange(len(reps)), reps["rx"].to_numpy(), reps["ry"].to_numpy())
    _, to_rep = nearest((tx0 + tx1) / 2, (ty0 + ty1) / 2, centres)
    reach = (to_rep + np.hypot(tx1 - tx0, ty1 - ty0) / 2) * (1 + 1e-9) + 1e-12
    has_rep = np.zeros(len(grid.salts), dtype=bool)
    has_rep[reps["cell"].to_numpy(np.int64)] = True
    targets = np.nonzero(np.isfinite(reach) & (grid.filled if grid.filled is not None else True))[0]
    pairs = _overlaps(grid, targets, tx0 - reach, tx1 + reach, ty0 - reach, ty1 + reach, has_rep)
    for name, edge in (("x0", tx0), ("x1", tx1), ("y0", ty0), ("y1", ty1)):
        pairs[name] = edge[pairs["target"].to_numpy()]
    table = spark.createDataFrame(pairs, PAIR_SCHEMA)
    inside = (
        (F.col("cx") >= F.col("gx0")) & (F.col("cx") <= F.col("gx1"))
        & (F.col("cy") >= F.col("gy0")) & (F.col("cy") <= F.col("gy1"))
    )

    def across(nearest_edge: bool) -> Column:
        """Distance from a centroid to the nearest or to the farthest place of a cell."""
        sides = []
        for c, low, high in (("cx", "x0", "x1"), ("cy", "y0", "y1")):
            ways = [F.col(low) - F.col(c), F.col(c) - F.col(high)]
            sides.append(F.greatest(*ways, F.lit(0.0)) if nearest_edge else F.greatest(*[F.abs(w) for w in ways]))
        return F.hypot(*sides)

    near = placed.join(table, "cell").where(inside)
    sure = near.groupBy("target").agg(F.min(across(nearest_edge=False)).alias("sure"))
    can_win = across(nearest_edge=True) <= F.col("sure") * (1 + 1e-9) + 1e-12
    copies = near.join(sure, "target").where(can_win)
    salted = copies.select("target", "centroid_id", "cx", "cy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
    return salted.select(
        (F.col("target") * F.lit(_SALT_SPAN) + F.col("salt")).alias("grp"), "centroid_id", "cx", "cy"
    )


def crowded_groups(copies: DataFrame) -> DataFrame:
    """``(grp, blocks)`` of the groups with more than ``MAX_CANDIDATES`` centroids."""
    # Blocks are filled by hash, so they are aimed at half the bound.
    counts = copies.groupBy("grp").count().where(F.col("count") > MAX_CANDIDATES)
    return counts.select("grp", F.ceil(2 * F.col("count") / MAX_CANDIDATES).cast("int").alias("blocks"))


def candidate_blocks(copies: DataFrame, crowded: DataFrame) -> DataFrame:
    """Copies of centroids for crowded groups, dealt out to the group's blocks."""
    block = F.pmod(F.xxhash64("centroid_id", "cx", "cy"), "blocks").cast("int").alias("block")
    return copies.join(crowded, "grp").select("grp", block, "centroid_id", "cx", "cy")


WINNER_SCHEMA = "grp long, x double, y double, n long, centroid_id int, distance double"


def _crowded_winners(indexed: DataFrame, copies: DataFrame, crowded: DataFrame) -> DataFrame:
    """``(x, y, n, centroid_id, distance)`` for every position in crowded groups, held by ``n`` points."""
    positions = indexed.join(crowded, "grp").groupBy("grp", "x", "y", "blocks").agg(F.count(F.lit(1)).alias("n"))
    asked = positions.select("grp", "x", "y", "n", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def winners(points: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        c, _, _, j, d = _solve(points, cands)
        ids = np.where(j >= 0, c.ids[np.maximum(j, 0)] if len(c) else -1, -1).astype("int32")
        return points[["grp", "x", "y", "n"]].assign(centroid_id=ids, distance=np.where(j >= 0, d, np.inf))

    blocks = candidate_blocks(copies, crowded)
    local = asked.groupBy("grp", "block").cogroup(blocks.groupBy("grp", "block")).applyInPandas(winners, WINNER_SCHEMA)
    best = local.groupBy("grp", "x", "y", "n").agg(F.min(F.struct("distance", "centroid_id")).alias("best"))
    distance = F.when(F.col("best.centroid_id") >= 0, F.col("best.distance"))
    return best.select("x", "y", "n", "best.centroid_id", distance.alias("distance"))


def _split_crowded(indexed: DataFrame, copies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Points and centroids of ordinary groups, and the winners in crowded ones, if there are any."""
    copies = copies.checkpoint()
    crowded = crowded_groups(copies).checkpoint()
    if crowded.isEmpty():
        return indexed, copies, None
    winners = _crowded_winners(indexed, copies, crowded)
    return indexed.join(crowded, "grp", "left_anti"), copies.join(crowded, "grp", "left_anti"), winners


def _expand(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [lo, hi], the index of the range and the value of every member."""
    sizes = np.maximum(hi - lo + 1, 0)
    owner = np.repeat(np.arange(len(lo)), sizes)
    starts = np.repeat(lo - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    return owner, starts + np.arange(sizes.sum())


def _overlaps(grid: CellGrid, targets, gx0, gx1, gy0, gy1, has_rep) -> pd.DataFrame:
    """Pairs (source cell with centroids, target cell) whose cell overlaps the target's grown rectangle."""
    first = np.searchsorted(grid.xb, gx0[targets], side="left")
    last = np.searchsorted(grid.xb, gx1[targets], side="right")
    which, strip = _expand(first, last)
    target = targets[which]
    lo = np.empty(len(target), dtype=np.int64)
    hi = np.empty(len(target), dtype=np.int64)
    for s in np.unique(strip):
        rows = strip == s
        lo[rows] = np.searchsorted(grid.yb[s], gy0[target[rows]], side="left")
        hi[rows] = np.searchsorted(grid.yb[s], gy1[target[rows]], side="right")
    which, block = _expand(lo, hi)
    target = target[which]
    source = strip[which] * grid.blocks + block
    keep = has_rep[source]
    target, source = target[keep], source[keep]
    return pd.DataFrame(
        {
            "cell": source.astype("int64"),
            "target": target.astype("int64"),
            "gx0": gx0[target], "gx1": gx1[target], "gy0": gy0[target], "gy1": gy1[target],
            "salts": grid.salts[target].astype("int64"),
        }
    )


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("cell", T.LongType()),
        T.StructField("target", T.LongType()),
        T.StructField("gx0", T.DoubleType()),
        T.StructField("gx1", T.DoubleType()),
        T.StructField("gy0", T.DoubleType()),
        T.StructField("gy1", T.DoubleType()),
        T.StructField("salts", T.LongType()),
        *[T.StructField(edge, T.DoubleType()) for edge in ("x0", "x1", "y0", "y1")],
    ]
)
CENTROID_FIELDS = [
    T.StructField("centroid_id", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
]


def _solve(points: pd.DataFrame, cands: pd.DataFrame):
    c = Centroids.of(cands["centroid_id"].to_numpy(), cands["cx"].to_numpy(), cands["cy"].to_numpy())
    x = points["x"].to_numpy(np.float64)
    y = points["y"].to_numpy(np.float64)
    j, d = nearest(x, y, c)
    return c, x, y, j, d


def spatial_partials(indexed: DataFrame, copies: DataFrame | None) -> DataFrame:
    """Per group and centroid id: assigned points, coordinate sums and squared distances."""
    if copies is None:
        return indexed.groupBy().agg(
            F.lit(-1).alias("centroid_id"), F.count(F.lit(1)).alias("n"),
            F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.lit(None).cast("double").alias("sse"),
        )

    def partials(points: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if points.empty:
            return pd.DataFrame({f.name: [] for f in PARTIAL_SCHEMA.fields})
        c, x, y, j, d = _solve(points, cands)
        ids = np.where(j >= 0, c.ids[np.maximum(j, 0)] if len(c) else -1, -1)
        frame = pd.DataFrame({"centroid_id": ids, "x": x, "y": y, "se": np.where(j >= 0, d * d, np.nan)})
        out = frame.groupby("centroid_id", as_index=False).agg(n=("x", "size"), sum_x=("x", "sum"), sum_y=("y", "sum"), sse=("se", "sum"))
        out.loc[out["centroid_id"] == -1, "sse"] = np.nan
        return out[["centroid_id", "n", "sum_x", "sum_y", "sse"]]

    ordinary, copies, winners = _split_crowded(indexed, copies)
    found = ordinary.groupBy("grp").cogroup(copies.groupBy("grp")).applyInPandas(partials, PARTIAL_SCHEMA)
    if winners is None:
        return found
    n = F.col("n")
    sums = [F.sum(n * F.col("x")).alias("sum_x"), F.sum(n * F.col("y")).alias("sum_y"), F.sum(n * F.col("distance") ** 2).alias("sse")]
    return found.unionByName(winners.groupBy("centroid_id").agg(F.sum(n).alias("n"), *sums))


def spatial_labels(indexed: DataFrame, copies: DataFrame | None) -> DataFrame:
    """Every point with its nearest centroid id (-1 without one) and the distance to it."""
    if copies is None:
        return indexed.select("x", "y", F.lit(-1).alias("centroid_id"), F.lit(None).cast("double").alias("distance"))

    def labels(points: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if points.empty:
            return pd.DataFrame({f.name: [] for f in LABELLED_SCHEMA.fields})
        c, x, y, j, d = _solve(points, cands)
        ids = np.where(j >= 0, c.ids[np.maximum(j, 0)] if len(c) else -1, -1).astype("int32")
        return pd.DataFrame({"x": x, "y": y, "centroid_id": ids, "distance": d})

    ordinary, copies, winners = _split_crowded(indexed, copies)
    found = ordinary.groupBy("grp").cogroup(copies.groupBy("grp")).applyInPandas(labels, LABELLED_SCHEMA)
    if winners is None:
        return found
    # A group holds a bounded number of points, and so does a position in it.
    every = winners.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
    return found.unionByName(every.select("x", "y", "centroid_id", "distance"))
