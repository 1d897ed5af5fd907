"""Coverage gaps: connected groups of points that no station is near.

Points are put into square cells so small that any two points of a cell are linked. Gaps are
then the connected components of cells instead of points. Whether two neighbouring cells are
linked mostly follows from their outermost points or their bounding boxes, and only for
the other cells are points compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.operators.clustering import label_with_seeds
from cirrus.operators.components import connected_components
from cirrus.session import checkpoint_root

#: Cells per radius: the diagonal of a cell is then shorter than the radius.
CELLS_PER_RADIUS = 1.5
#: A cell's number is its column times this, plus its row.
COLUMN_STEP = 1 << 32


def _neighbours() -> list[int]:
    """Steps from a cell to those that may hold points within the radius, one of each two opposite ones."""
    far = math.ceil(CELLS_PER_RADIUS)
    steps = [(i, j) for i in range(far + 1) for j in range(-far, far + 1)]
    return [i * COLUMN_STEP + j for i, j in steps if (i, j) > (0, 0)]


def _distance(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def _beyond(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Length of the gap between two ranges, 0 if they meet."""
    return F.greatest(low - other_high, other_low - high, F.lit(0.0))


def _outlines(points: DataFrame) -> DataFrame:
    """Per cell: its bounding box and its outermost points in eight directions."""
    x, y = F.col("x"), F.col("y")
    ends = [pick(F.struct("x", "y"), along) for along in (x, y, x + y, x - y) for pick in (F.min_by, F.max_by)]
    box = F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    return points.groupBy("cell").agg(box.alias("box"), F.array_distinct(F.array(*ends)).alias("ends"))


def _cell_links(points: DataFrame, radius: float) -> DataFrame:
    """Pairs ``(a, b)`` of cells that hold points within ``radius`` of each other, from distinct ``(cell, x, y)``."""
    outlines = _outlines(points).checkpoint()
    first = outlines.select(F.col("cell").alias("a"), F.col("box").alias("box_a"), F.col("ends").alias("ends_a"))
    second = outlines.select(F.col("cell").alias("b"), F.col("box").alias("box_b"), F.col("ends").alias("ends_b"))
    steps = F.explode(F.array(*[F.lit(step) for step in _neighbours()]))
    pairs = first.withColumn("step", steps).withColumn("b", F.col("a") + F.col("step")).join(second, "b")

    def apart(one: str, other: str) -> Column:
        across = _beyond(*[F.col(c) for c in (f"{one}.x0", f"{one}.x1", f"{other}.x0", f"{other}.x1")])
        return _distance(across, _beyond(*[F.col(c) for c in (f"{one}.y0", f"{one}.y1", f"{other}.y0", f"{other}.y1")]))

    sure = F.exists("ends_a", lambda p: F.exists("ends_b", lambda q: _distance(p["x"] - q["x"], p["y"] - q["y"]) <= radius))
    judged = pairs.where(apart("box_a", "box_b") <= radius).select("a", "b", "box_a", "box_b", sure.alias("sure")).checkpoint()

    def facing(cell: str, box: str) -> DataFrame:
        """Points of one cell of each open pair that the other cell's box does not rule out."""
        own = F.struct(F.col("x").alias("x0"), F.col("x").alias("x1"), F.col("y").alias("y0"), F.col("y").alias("y1"))
        found = judged.where("NOT sure").join(points.withColumnRenamed("cell", cell), cell).withColumn("own", own)
        return found.where(apart("own", box) <= radius).select("a", "b", "x", "y")

    left, right = facing("a", "box_b").alias("l"), facing("b", "box_a").alias("r")
    close = _distance(F.col("l.x") - F.col("r.x"), F.col("l.y") - F.col("r.y")) <= radius
    met = left.join(right, (F.col("l.a") == F.col("r.a")) & (F.col("l.b") == F.col("r.b")) & close, "left_semi")
    return judged.where("sure").select("a", "b").unionByName(met.select("a", "b").distinct())


def coverage_gaps(points: DataFrame, stations: DataFrame, radius: float) -> DataFrame:
    """``(x, y, n, distance)`` of every gap among ``points`` that have no station within ``radius``.

    Points within ``radius`` of each other, or linked by a chain of such points, form one gap of
    ``n`` points. ``x`` and ``y`` are those of the point farthest from its nearest station, at
    ``distance``; ties go to the least ``x``, then the least ``y``. Without stations all points
    are in gaps and ``distance`` is null. Both inputs hold finite ``(x, y)``; equal points count
    each.
    """
    checkpoint_root(points.sparkSession)
    seeds = stations.select(F.lit(0).alias("centroid_id"), F.col("x").alias("cx"), F.col("y").alias("cy")).distinct()
    near = label_with_seeds(points, seeds).withColumn("distance", F.nanvl("distance", F.lit(None).cast("double")))
    column, row = (F.floor(F.col(c) * (CELLS_PER_RADIUS / radius)) for c in ("x", "y"))
    unserved = (
        near.where(F.col("distance").isNull() | (F.col("distance") > radius))
        .groupBy("x", "y")
        .agg(F.count("*").alias("n"), F.max("distance").alias("distance"))
        .withColumn("cell", column * COLUMN_STEP + row)
        .checkpoint()
    )
    gaps = connected_components(_cell_links(unserved.select("cell", "x", "y"), radius))
    farthest = F.max(F.struct("distance", (-F.col("x")).alias("west"), (-F.col("y")).alias("south"))).alias("spot")
    cells = unserved.groupBy("cell").agg(F.sum("n").alias("n"), farthest)
    joined = cells.join(gaps, F.col("cell") == F.col("node"), "left").withColumn("gap", F.coalesce("component", "cell"))
    merged = joined.groupBy("gap").agg(F.sum("n").alias("n"), F.max("spot").alias("spot"))
    return merged.select((-F.col("spot.west")).alias("x"), (-F.col("spot.south")).alias("y"), "n", "spot.distance")
