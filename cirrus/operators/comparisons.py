"""Whether measured differences are real: platforms against noise, and runs against their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.operators.ordered import with_earlier
from cirrus.operators.series import LOWER_IS_BETTER

GROUP = ["suite", "metric"]
PAIR = [*GROUP, "platform_a", "platform_b"]
SERIES = ["suite", "node", "platform", "metric"]


def platform_differences(samples: DataFrame, limit: float = 2.576) -> DataFrame:
    """Per suite, metric and two platforms: how often one beats the other, and whether that is more than noise.

    A rank-sum test: ``share`` is the part of all pairs of one sample from each platform in
    which ``platform_a`` has the better value, equal ones counting half, and ``z`` its distance
    from one half in standard errors, corrected for ties; null if all values are equal.
    ``differs`` says that it lies beyond ``limit`` (by default the 1 % level).

    Samples are first counted per value. The number of samples below each value then comes
    from running totals that many tasks share, so no task orders a whole metric.
    """
    counts = samples.groupBy(*GROUP, "platform", "value").agg(F.count(F.lit(1)).alias("c"))
    platforms = counts.select(*GROUP, "platform").distinct()
    pairs = platforms.withColumnRenamed("platform", "platform_a").join(platforms.withColumnRenamed("platform", "platform_b"), GROUP)
    is_a, is_b = (F.col("platform") == F.col(p) for p in ("platform_a", "platform_b"))
    held = counts.join(pairs.where("platform_a < platform_b"), GROUP).where(is_a | is_b)

    def count_if(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("c"))), F.lit(0))

    values = held.groupBy(*PAIR, "value").agg(count_if(is_a).alias("a"), count_if(is_b).alias("b"))
    placed = with_earlier(values, PAIR, ["value"], {"below": ("sum", "b")})
    a, b, ties = (F.col(c).cast("double") for c in ("a", "b", "below"))
    sums = placed.groupBy(*PAIR).agg(
        F.sum("a").alias("n_a"),
        F.sum("b").alias("n_b"),
        F.sum(a * (ties + b / 2)).alias("above"),
        F.sum((a + b) ** 3 - (a + b)).alias("tied"),
        F.count(F.lit(1)).alias("values"),
    )
    both, n = F.col("n_a").cast("double") * F.col("n_b"), (F.col("n_a") + F.col("n_b")).cast("double")
    share = F.when(F.col("metric").isin(*LOWER_IS_BETTER), 1 - F.col("above") / both).otherwise(F.col("above") / both)
    error = F.sqrt(both / 12 * (n + 1 - F.col("tied") / (n * (n - 1))))
    z = F.when(F.col("values") > 1, (F.col("share") - 0.5) * both / error)
    found = sums.withColumn("share", share).withColumn("z", z)
    return found.select(*PAIR, "n_a", "n_b", "share", "z", F.coalesce(F.abs("z") > limit, F.lit(False)).alias("differs"))


def with_disturbance(runs: DataFrame) -> DataFrame:
    """Runs with a positive duration, each once, and whether another run of the same suite and node overlaps it.

    Among runs in order of their start, one overlaps an earlier one if any of those ends after
    its start, and a later one if the next starts before its end.
    """
    timed = runs.distinct().where(F.col("end_ns") > F.col("start_ns"))
    timed = timed.withColumns({"_back": -F.col("start_ns"), "_id": -F.col("run_id")})
    node = ["suite", "node"]
    after = with_earlier(timed, node, ["_back", "_id"], {"_next": ("max", "_back")})
    both = with_earlier(after, node, ["start_ns", "run_id"], {"_ended": ("max", "end_ns")})
    overlaps = (F.col("_ended") > F.col("start_ns")) | (-F.col("_next") < F.col("end_ns"))
    return both.withColumn("disturbed", F.coalesce(overlaps, F.lit(False))).drop("_back", "_id", "_next", "_ended")


def contention_effect(runs: DataFrame, values: DataFrame) -> DataFrame:
    """Per series: mean value of runs that had the machine to themselves and of runs that shared it, and their ratio.

    ``values`` holds ``(run_id, value)``. Runs without a value can disturb others but are not counted.
    """
    known = with_disturbance(runs).join(values.where(F.col("value").isNotNull()).select("run_id", "value"), "run_id")
    kinds = {"quiet": ~F.col("disturbed"), "disturbed": F.col("disturbed")}
    found = known.groupBy(*SERIES).agg(
        *[F.count_if(is_kind).alias(kind) for kind, is_kind in kinds.items()],
        *[F.avg(F.when(is_kind, F.col("value").cast("double"))).alias(f"mean_{kind}") for kind, is_kind in kinds.items()],
    )
    return found.withColumn("ratio", F.when(F.col("mean_quiet") != 0, F.col("mean_disturbed") / F.col("mean_quiet")))
