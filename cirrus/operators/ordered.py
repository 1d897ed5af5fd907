"""Order statistics and ordered scans over groups that may be very large.

A group (for example one benchmark series) can hold a large share of all rows,
so nothing here sorts or buffers a whole group in one task:

- ``exact_medians`` narrows each group's median to a thin value band with an
  approximate quantile summary, then counts exactly: rows below the band, and
  distinct values inside it. Only the band is ordered.
- ``values_at`` finds the value at any place of a group by cutting it at approximate
  quantiles, counting the slices exactly and going on with the one that holds the place.
  Groups whose band misses the median, or is too large to be ordered, go that way.
- ``number_rows`` gives every row its place in its group. Buckets of consecutive
  places hold a fixed number of rows, so windows over (group, bucket) stay small and
  results are stitched across bucket edges from one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.session import checkpoint_root

# Parts that each round of the search for a place cuts a group into.
SLICES = 100
# Different values near a median that one task may order.
MAX_BAND = 1_000_000
# Rows that a table of one row per group may have to be copied to every executor, a few megabytes.
MAX_COPIED = 50_000


def copied_if_small(groups: DataFrame) -> DataFrame:
    """A written table of groups, to be joined without moving the other side as long as it is small.

    The planner only guesses the size of such a table, and by default moves both sides.
    """
    return F.broadcast(groups) if groups.count() <= MAX_COPIED else groups


def _pick(values: DataFrame, keys: Sequence[str], ranks: DataFrame) -> DataFrame:
    """From (keys, v, c, before) rows, the values holding the lower and upper middle ranks."""
    ordered = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = values.join(ranks, list(keys)).withColumn("upto", F.col("before") + F.sum("c").over(ordered))
    placed = placed.withColumn("start", F.col("upto") - F.col("c") + 1)

    def holds(rank: str) -> Column:
        return (F.col("start") <= F.col(rank)) & (F.col(rank) <= F.col("upto"))

    return placed.groupBy(*keys).agg(
        F.max(F.when(holds("r_lo"), F.col("v"))).alias("m_lo"),
        F.max(F.when(holds("r_hi"), F.col("v"))).alias("m_hi"),
    )


def values_at(samples: DataFrame, places: DataFrame, keys: Sequence[str], value: str = "value", accuracy: int = 10000) -> DataFrame:
    """(keys..., place, v): the value at each place, counted from 1 in ascending order of its group.

    ``places`` holds (keys..., place). Each round leaves about one of ``SLICES`` equal parts
    of what could hold a place, and at least the smallest value goes, so the rounds end even
    with the coarsest summaries. No step orders the values of a group.
    """
    keys = [*keys, "place"]
    checkpoint_root(samples.sparkSession)
    joined = samples.select(*keys[:-1], F.col(value).alias("v")).join(places, keys[:-1])
    # The first round cuts whole groups; ``before`` counts the rows of a group below ``low``.
    open_ = joined.groupBy(*keys).agg(F.min("v").alias("low"), F.max("v").alias("high")).withColumn("before", F.lit(0).cast("long")).checkpoint()
    found = open_.where("low = high")
    while not (open_ := open_.where("low < high")).isEmpty():
        inside = joined.join(open_, keys).where(F.col("v").between(F.col("low"), F.col("high")))
        shares = [i / SLICES for i in range(1, SLICES)]
        cuts = inside.groupBy(*keys).agg(F.array_distinct(F.concat(F.array(F.min("v")), F.percentile_approx("v", shares, accuracy))).alias("cuts"))
        # A slice holds the values above one cut, up to the next.
        number = F.size(F.filter("cuts", lambda cut: cut < F.col("v")))
        slices = inside.join(cuts, keys).groupBy(*keys, "before", number.alias("slice")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        upto = F.col("before") + F.sum("rows").over(Window.partitionBy(*keys).orderBy("slice"))
        slices = slices.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("rows"))
        holds = (F.col("before") < F.col("place")) & (F.col("place") <= F.col("upto"))
        open_ = slices.where(holds).select(*keys, "low", "high", "before").checkpoint()
        found = found.unionByName(open_.where("low = high"))
    return found.select(*keys, F.col("low").alias("v"))


def exact_medians(samples: DataFrame, keys: Sequence[str], value: str = "value", accuracy: int = 10000, also: Sequence[Column] = ()) -> DataFrame:
    """(keys..., n, median): the exact median of ``value`` per group, as an exact decimal.

    For even n the median is the mean of the two middle values. Memory per group is
    bounded by the quantile summary and by ``MAX_BAND`` values around the median, not by
    the group size. ``also`` names further aggregates of the groups, which are
    worked out in the same pass. The small per-group results are checkpointed, so this
    function runs Spark jobs when called.
    """
    keys = list(keys)
    eps = 1.0 / accuracy
    bounds = F.percentile_approx(value, [max(0.0, 0.5 - 2 * eps), min(1.0, 0.5 + 2 * eps)], accuracy)
    checkpoint_root(samples.sparkSession)
    stats = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), bounds.alias("b"), *also).checkpoint()
    kept = [c for c in stats.columns if c != "b"]
    stats = stats.select(
        *kept,
        F.col("b")[0].alias("lo"),
        F.col("b")[1].alias("hi"),
        F.expr("(n + 1) div 2").alias("r_lo"),
        F.expr("n div 2 + 1").alias("r_hi"),
    )
    # About 4/accuracy of a group lies in its band.
    ranks = stats.where(F.col("n") * 4 <= MAX_BAND * accuracy).select(*keys, "r_lo", "r_hi")
    v = F.col(value)
    side = F.when(v < F.col("lo"), F.lit(-1)).when(v > F.col("hi"), F.lit(1)).otherwise(F.lit(0))
    tallies = (
        samples.select(*keys, value)
        .join(copied_if_small(stats.select(*keys, "lo", "hi")), keys)
        .groupBy(*keys, side.alias("side"), F.when(side == 0, v).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    below = tallies.where(F.col("side") == -1).select(*keys, F.col("c").alias("before"))
    band = (
        tallies.where(F.col("side") == 0)
        .select(*keys, "v", "c")
        .join(below, keys, "left")
        .withColumn("before", F.coalesce(F.col("before"), F.lit(0)))
    )
    # The per-group result is small; materialize it once and search only for the medians of
    # groups whose band missed a middle rank or held too many values (in practice none).
    narrowed = stats.select(*kept).join(_pick(band, keys, ranks), keys, "left").checkpoint()
    hit = F.col("m_lo").isNotNull() & F.col("m_hi").isNotNull()
    found = narrowed.where(hit)
    missed = narrowed.where(~hit).select(*kept)
    if not missed.isEmpty():
        middle = F.explode(F.array_distinct(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))))
        redone = values_at(samples, missed.select(*keys, middle.alias("place")), keys, value, accuracy)
        redone = redone.groupBy(*keys).agg(F.min("v").alias("m_lo"), F.max("v").alias("m_hi")).join(missed, keys)
        found = found.unionByName(redone.select(*found.columns))
    median = (F.col("m_lo") + F.col("m_hi")) / F.lit(2)
    return found.select(*kept, median.alias("median"))


def number_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``: their place, from 1, in their group by the columns ``order``.

    Rows are spread over tasks by ranges of group and order, so that a large group is
    numbered by many tasks, and each range starts from the number of rows before it. The
    ranges are checkpointed in order, so this function runs Spark jobs when called.
    """
    keys, order = list(keys), list(order)
    checkpoint_root(rows.sparkSession)
    ranges = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Ids are consecutive within a range, so a row's place is its id, moved by the same number for all rows of its group there.
    ranges = ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_id")).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    starts = starts.select(*keys, "_range", (before + 1 - F.col("_first")).alias("_shift")).checkpoint()
    numbered = ranges.join(copied_if_small(starts), [*keys, "_range"])
    return numbered.withColumn("pos", F.col("_id") + F.col("_shift")).drop("_range", "_id", "_shift")


def with_earlier(rows: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with running totals over the rows before each in its group by the columns ``order``.

    ``totals`` names the new columns: each is the ``sum`` (0 for the first row) or the ``max``
    (null for it) of a column. As in ``number_rows``, ranges of a group are added up by many
    tasks and then started from what lies before them.
    """
    keys, order = list(keys), list(order)
    checkpoint_root(rows.sparkSession)
    ranges = rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    def over(how: str, column: str, window: Window) -> Column:
        total = F.sum(column).over(window) if how == "sum" else F.max(column).over(window)
        return F.coalesce(total, F.lit(0)) if how == "sum" else total

    each = ranges.groupBy(*keys, "_range").agg(*[F.sum(c).alias(n) if how == "sum" else F.max(c).alias(n) for n, (how, c) in totals.items()])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = each.select(*keys, "_range", *[over(how, n, before).alias(f"_{n}") for n, (how, _) in totals.items()])
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumns({n: over(how, c, inside) for n, (how, c) in totals.items()}).join(starts, [*keys, "_range"])
    joined = {n: F.col(n) + F.col(f"_{n}") if how == "sum" else F.greatest(n, f"_{n}") for n, (how, _) in totals.items()}
    return placed.withColumns(joined).drop("_range", *[f"_{n}" for n in totals])


def bucket_of(pos: Column, rows_per_bucket: int) -> Column:
    """Number of the bucket, from 0, that holds a place when every bucket but the last is full."""
    return F.floor((pos - 1) / F.lit(rows_per_bucket))
