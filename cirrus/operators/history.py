"""Lasting and shared changes in long benchmark series.

Every sample is judged by the medians of its neighbours in time. Series are cut into
buckets of consecutive samples, and each bucket also receives the few samples around it
that its windows reach, so a long series is spread over many tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.series import SERIES_KEYS, utc_day
from cirrus.operators.ordered import bucket_of, exact_medians, number_rows
from cirrus.operators.series import LOWER_IS_BETTER

NEIGHBOURS = 24
ROWS_PER_BUCKET = 4096


def _with_neighbours(samples: DataFrame, reach: int, rows_per_bucket: int) -> DataFrame:
    """Numbered samples by bucket, with copies of the ``reach`` samples before and after each bucket."""
    if rows_per_bucket < 2 * reach:
        raise ValueError("a bucket must hold at least the samples that its windows reach")
    pos = F.col("pos")
    buckets = F.array_distinct(F.array(*[bucket_of(p, rows_per_bucket) for p in (pos, pos + reach, F.greatest(pos - reach, F.lit(1)))]))
    return number_rows(samples, SERIES_KEYS, ["time", "value"]).withColumn("bucket", F.explode(buckets))


def _middle(values: Column) -> Column:
    """Median of an array of ``NEIGHBOURS`` decimals, exactly; null where half of them or more are missing."""
    ordered = F.array_sort(values)
    both = F.get(ordered, F.lit(NEIGHBOURS // 2 - 1)) + F.get(ordered, F.lit(NEIGHBOURS // 2))
    return (both * F.lit(Decimal("0.5"))).cast("decimal(19,4)")


def _distance(values: Column, level: Column) -> Column:
    """Sum of the absolute differences of an array of decimals from a level."""
    zero = F.lit(0).cast("decimal(30,4)")
    return F.aggregate(values, zero, lambda total, v: (total + F.abs(v - level)).cast("decimal(30,4)"))


def change_points(samples: DataFrame, threshold: float = 0.05, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Times at which the level of a series shifts, with the levels ``before`` and ``after``.

    A sample is a candidate when the median of the 24 samples before it and that of the 24
    that start with it differ by more than ``threshold`` of the former. Consecutive
    candidates in the same direction are one change, placed where the two levels fit the
    samples best, at the earliest such place. Disturbances shorter than half a window move
    neither median and give no row.
    """
    near = Window.partitionBy(*SERIES_KEYS, "bucket").orderBy("pos")
    rows = _with_neighbours(samples, NEIGHBOURS + 1, rows_per_bucket)
    rows = rows.withColumn("former", F.collect_list("value").over(near.rowsBetween(-NEIGHBOURS, -1)))
    rows = rows.withColumn("latter", F.collect_list("value").over(near.rowsBetween(0, NEIGHBOURS - 1)))
    full = rows.where((F.size("former") == NEIGHBOURS) & (F.size("latter") == NEIGHBOURS))
    levels = full.withColumn("before", _middle(F.col("former"))).withColumn("after", _middle(F.col("latter")))
    shift = F.col("after") - F.col("before")
    moved = levels.where(F.abs(shift) > F.lit(Decimal(str(threshold))) * F.abs("before")).withColumn("rises", shift > 0)

    # A run starts where the sample before is no candidate in the same direction.
    goes_on = (F.lag("pos").over(near) == F.col("pos") - 1) & (F.lag("rises").over(near) == F.col("rises"))
    marked = moved.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    own = marked.where(F.col("bucket") == bucket_of(F.col("pos"), rows_per_bucket))
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = own.groupBy(*SERIES_KEYS, "bucket").agg(F.sum("starts").alias("starts"))
    counts = counts.select(*SERIES_KEYS, "bucket", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("runs_before"))
    in_bucket = F.sum("starts").over(near.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = own.withColumn("run", in_bucket).join(counts, [*SERIES_KEYS, "bucket"])
    misfit = _distance(F.col("former"), F.col("before")) + _distance(F.col("latter"), F.col("after"))
    best = runs.groupBy(*SERIES_KEYS, (F.col("runs_before") + F.col("run")).alias("run")).agg(
        F.min(F.struct(misfit.alias("misfit"), "pos", "time", "before", "after")).alias("best")
    )
    return best.select(*SERIES_KEYS, "best.time", "best.before", "best.after")


def shared_slowdowns(samples: DataFrame, threshold: float = 0.03, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Hours in which most series of a node slowed down: ``(suite, node, hour, measured, slow)``.

    A sample is slow when it is worse than the median of the 24 samples before it by more
    than ``threshold``. An hour counts when at least two series, and more than half of those
    measured in it, hold a slow sample.
    """
    near = Window.partitionBy(*SERIES_KEYS, "bucket").orderBy("pos")
    rows = _with_neighbours(samples, NEIGHBOURS, rows_per_bucket)
    rows = rows.withColumn("former", F.collect_list("value").over(near.rowsBetween(-NEIGHBOURS, -1)))
    own = (F.col("bucket") == bucket_of(F.col("pos"), rows_per_bucket)) & (F.size("former") == NEIGHBOURS)
    judged = rows.where(own).withColumn("usual", _middle(F.col("former")))
    less, more = (F.lit(Decimal(str(1 + sign * threshold))) * F.col("usual") for sign in (-1, 1))
    is_slow = F.when(F.col("metric").isin(*LOWER_IS_BETTER), F.col("value") > more).otherwise(F.col("value") < less)
    by_series = judged.groupBy(*SERIES_KEYS, _hour(F.col("time")).alias("hour")).agg(F.max(is_slow).alias("slow"))
    hours = by_series.groupBy("suite", "node", "hour").agg(
        F.count(F.lit(1)).alias("measured"), F.count_if("slow").alias("slow")
    )
    return hours.where((F.col("slow") >= 2) & (2 * F.col("slow") > F.col("measured")))


def _hour(time: Column) -> Column:
    """Start of the UTC hour of an epoch-seconds value."""
    return F.timestamp_seconds(time - F.pmod(time, F.lit(3600)))


def metric_correlations(samples: DataFrame) -> DataFrame:
    """Pearson correlation of each two metrics of a platform on a node, over the hours that both have.

    An hour's value is the mean of its samples. The result is null for a single hour and
    where a metric never changes.
    """
    place = ["suite", "node", "platform", "hour"]
    mean = F.sum("value") / F.count("value").cast("decimal(10,0)")
    hourly = samples.groupBy(*place[:3], "metric", _hour(F.col("time")).alias("hour")).agg(mean.cast("double").alias("mean"))
    a = hourly.select(*place, F.col("metric").alias("metric_a"), F.col("mean").alias("a"))
    b = hourly.select(*place, F.col("metric").alias("metric_b"), F.col("mean").alias("b"))
    pairs = a.join(b, place).where(F.col("metric_a") < F.col("metric_b"))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    corr = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("a", "b"), spread))))
    return pairs.groupBy(*place[:3], "metric_a", "metric_b").agg(F.count(F.lit(1)).alias("n"), corr.alias("corr"))


def daily_rhythm(samples: DataFrame) -> DataFrame:
    """Per series: how much of its variation follows the hour of the day, and its worst hour.

    Values are taken relative to the median of their UTC day, so that lasting shifts do not
    count; days with a median of 0 or less are left out. ``strength`` is 1 if every hour always
    has the same level and about 0 if the hour tells nothing; null if that cannot be said.
    """
    daily = [*SERIES_KEYS, "day"]
    dated = samples.withColumn("day", utc_day(F.col("time")))
    medians = exact_medians(dated, daily).where("median > 0").select(*daily, "median")
    level = F.col("value").cast("double") / F.col("median").cast("double")
    hour = F.floor(F.pmod("time", F.lit(86400)) / 3600).cast("int")
    levels = dated.join(medians, daily).select(*SERIES_KEYS, hour.alias("hour"), level.alias("level"))
    hours = levels.groupBy(*SERIES_KEYS, "hour").agg(
        F.count(F.lit(1)).alias("c"), F.avg("level").alias("mean"), F.var_pop("level").alias("var"), F.min("level").alias("min"), F.max("level").alias("max")
    )
    # For a benchmark in which less is better, the worst hour has the highest level.
    badness = F.when(F.col("metric").isin(*LOWER_IS_BETTER), -F.col("mean")).otherwise(F.col("mean"))
    worst = F.min_by(F.struct("hour", "mean"), F.struct(badness, "hour"))
    c, mean = F.col("c"), F.col("mean")
    sums = hours.groupBy(*SERIES_KEYS).agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("h"), worst.alias("worst"), F.sum(c * F.col("var")).alias("within"),
        (F.sum(c * mean * mean) - F.sum(c * mean) ** 2 / F.sum("c")).alias("between"), (F.max("max") > F.min("min")).alias("varies"),
    )
    n, within = F.col("n"), F.col("within")
    strength = 1 - (within / (n - F.col("h"))) / ((within + F.greatest("between", F.lit(0.0))) / (n - 1))
    strength = F.when((n > F.col("h")) & F.col("varies"), strength)
    return sums.select(*SERIES_KEYS, "n", F.col("worst.hour").alias("worst_hour"), F.col("worst.mean").alias("worst_level"), strength.alias("strength"))
