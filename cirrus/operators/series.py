"""Statistics, comparisons and anomaly searches over benchmark series.

Samples are rows (suite, node, platform, metric, time, value). A series is
(suite, node, platform, metric); suites are never pooled, because the same
metric name means different things in different suites. Platform-level figures
pool the nodes of a platform within its suite.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.series import SERIES_KEYS, mean, path_is_valid, utc_day
from cirrus.operators.ordered import bucket_of, copied_if_small, exact_medians, number_rows
from cirrus.session import checkpoint_root
from cirrus.sources.measurements import SAMPLE_COLUMNS

# Baseline platform of each suite for ratios.
BASELINES = {"virt": "native", "cloud": "ec2"}
# Metrics where a smaller value is better; larger is better for all others.
LOWER_IS_BETTER = ("mem", "fork")
PLATFORM_KEYS = ["suite", "metric", "platform"]


def clean_samples(rows: DataFrame) -> DataFrame:
    """Samples with a value, each distinct (series, time, value) once."""
    return rows.where(F.col("value").isNotNull()).select(*SAMPLE_COLUMNS).distinct()


def _level_stats(samples: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean, min, max and sample stddev per group, with the exact median as ``median_exact``."""
    levels = [
        mean("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").cast("double").alias("stddev"),
    ]
    return exact_medians(samples, keys, also=levels).withColumnRenamed("median", "median_exact")


def series_summary(samples: DataFrame) -> DataFrame:
    """Per series: n, mean, median, min, max, spread, sample stddev and coefficient of variation."""
    stats = _level_stats(samples, SERIES_KEYS)
    return stats.select(
        *SERIES_KEYS,
        "n",
        "mean",
        F.col("median_exact").cast("double").alias("median"),
        "min",
        "max",
        (F.col("max") - F.col("min")).cast("decimal(18,3)").alias("spread"),
        "stddev",
        F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean")).alias("cv"),
    )


def series_medians(samples: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Per series: n, and the exact median as a decimal (mean of the two middle values for even n)."""
    return exact_medians(samples, keys).select(*keys, "n", "median")


def platform_means(samples: DataFrame) -> DataFrame:
    """Mean value per (suite, metric, platform), pooled over nodes."""
    return samples.groupBy(*PLATFORM_KEYS).agg(mean("value").alias("mean"))


def _baseline_of(suite: Column) -> Column:
    expr = F.lit(None).cast("string")
    for s, platform in BASELINES.items():
        expr = F.when(suite == s, F.lit(platform)).otherwise(expr)
    return expr


def _with_ratio(means: DataFrame) -> DataFrame:
    is_base = F.col("platform") == _baseline_of(F.col("suite"))
    base = F.max(F.when(is_base, F.col("mean"))).over(Window.partitionBy("suite", "metric"))
    return means.withColumn("base_mean", base).withColumn("ratio", F.when(F.col("base_mean") != 0, F.col("mean") / F.col("base_mean"))).drop("base_mean")


def compare_to_baseline(samples: DataFrame) -> DataFrame:
    """Each platform's mean per metric and its ratio to the suite's baseline platform."""
    return _with_ratio(platform_means(samples)).select("suite", "platform", "metric", "mean", "ratio")


def compare_metrics(samples: DataFrame, a: str = "disk-sequential", b: str = "disk-random") -> DataFrame:
    """Per (suite, platform): mean of metric a, mean of metric b and their ratio."""
    pair = samples.where(F.col("metric").isin(a, b))

    def mean_of_when(metric: str) -> Column:
        picked = F.when(F.col("metric") == metric, F.col("value"))
        return F.try_divide(F.sum(picked).cast("double"), F.count(picked).cast("double"))

    means = pair.groupBy("suite", "platform").agg(
        mean_of_when(a).alias("mean_a"),
        mean_of_when(b).alias("mean_b"),
    )
    return means.withColumn("ratio", F.when(F.col("mean_b") != 0, F.col("mean_a") / F.col("mean_b")))


def _ranked(means: DataFrame) -> DataFrame:
    signed = F.when(F.col("metric").isin(*LOWER_IS_BETTER), F.col("mean")).otherwise(-F.col("mean"))
    order = Window.partitionBy("suite", "metric").orderBy(signed)
    return means.withColumn("rank", F.rank().over(order).cast("int"))


def rank_platforms(samples: DataFrame) -> DataFrame:
    """Platforms ranked per (suite, metric) by mean; ties share a rank, the next is skipped."""
    return _ranked(platform_means(samples)).select("suite", "metric", "platform", "mean", "rank")


def platform_report(samples: DataFrame) -> DataFrame:
    """Per (suite, metric, platform): n, mean, median, stddev, rank and ratio to baseline."""
    stats = _level_stats(samples, PLATFORM_KEYS).withColumn("median", F.col("median_exact").cast("double"))
    report = _with_ratio(_ranked(stats))
    return report.select(*PLATFORM_KEYS, "n", "mean", "median", "stddev", "rank", "ratio")


def find_spikes(samples: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Samples strictly above (1 + threshold) times their series median, in exact decimals."""
    factor = F.lit(Decimal(str(1 + threshold)))
    medians = series_medians(samples)
    joined = samples.join(medians, SERIES_KEYS)
    return joined.where(F.col("value") > factor * F.col("median")).select(
        *SERIES_KEYS, "time", "value", F.col("median").cast("double").alias("median")
    )


def platform_spike_rates(samples: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Per (suite, metric, platform): samples, how many of them are spikes, and their share.

    Spikes are those of :func:`find_spikes`, each judged by the median of its own series.
    """
    is_spike = F.col("value") > F.lit(Decimal(str(1 + threshold))) * F.col("median")
    rates = samples.join(series_medians(samples), SERIES_KEYS).groupBy(*PLATFORM_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_spike).alias("spikes")
    )
    return rates.withColumn("rate", F.col("spikes") / F.col("n"))


def find_dips(samples: DataFrame, threshold: float = 0.03, min_len: int = 2, rows_per_bucket: int = 4096) -> DataFrame:
    """Maximal runs of at least ``min_len`` consecutive samples below (1 - threshold) x median.

    Samples are ordered by (time, value) within their series. Each series is cut
    into buckets of consecutive samples; runs are found inside each bucket with small windows
    (consecutive low samples share position minus low-rank), and runs touching a
    bucket edge are joined across buckets: the suffix of a bucket, the following
    all-low buckets and the prefix of the next bucket form one run.
    """
    factor = F.lit(Decimal(str(1 - threshold)))
    # The medians are read from the written copy of the numbered rows.
    numbered = number_rows(samples, SERIES_KEYS, ["time", "value"])
    medians = copied_if_small(series_medians(numbered).withColumnRenamed("n", "length"))
    # Only low samples are dealt out by bucket; the length of a series tells where its last bucket ends.
    low = numbered.join(medians, SERIES_KEYS).where(F.col("value") < factor * F.col("median"))
    low = low.withColumn("bucket", bucket_of(F.col("pos"), rows_per_bucket))
    in_bucket = Window.partitionBy(*SERIES_KEYS, "bucket")
    low = low.withColumn("run", F.col("pos") - F.row_number().over(in_bucket.orderBy("pos")))
    bucket_end = F.least((F.col("bucket") + 1) * rows_per_bucket, F.max("length"))
    runs = low.groupBy(*SERIES_KEYS, "bucket", "run").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        (F.min("pos") == F.col("bucket") * rows_per_bucket + 1).alias("at_start"),
        (F.max("pos") == bucket_end).alias("at_end"),
    )
    inner = runs.where(~F.col("at_start") & ~F.col("at_end"))
    edge = runs.where(F.col("at_start") | F.col("at_end"))
    # A chain is numbered by the buckets up to its first one, less those that are low throughout.
    upto = Window.partitionBy(*SERIES_KEYS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_low = F.count_if(F.col("at_start") & F.col("at_end")).over(upto)
    ends_here = (F.col("at_start") & ~F.col("at_end")).cast("int")
    pieces = edge.withColumn("chain", F.col("bucket") - all_low - ends_here)
    stitched = pieces.groupBy(*SERIES_KEYS, "chain").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
    )
    cols = [*SERIES_KEYS, "start_time", "end_time", "n", "min_value"]
    dips = inner.select(*cols).unionByName(stitched.select(*cols))
    return dips.where(F.col("n") >= min_len).withColumn("n", F.col("n").cast("bigint"))


def approx_series_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per series: n and approximate 50th and 95th percentiles from bounded-size summaries."""
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return samples.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *SERIES_KEYS, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def series_gaps(samples: DataFrame, max_step: int = 5400, rows_per_bucket: int = 4096) -> DataFrame:
    """Pairs of consecutive distinct sample times of a series more than ``max_step`` seconds apart.

    Successors are found inside buckets of consecutive times of each series, and between
    the last time of a bucket and the first time of the next one.
    """
    times = number_rows(samples.select(*SERIES_KEYS, "time").distinct(), SERIES_KEYS, ["time"])
    times = times.withColumn("bucket", bucket_of(F.col("pos"), rows_per_bucket))
    inside = times.withColumn(
        "gap_end", F.lead("time").over(Window.partitionBy(*SERIES_KEYS, "bucket").orderBy("time"))
    ).select(*SERIES_KEYS, F.col("time").alias("gap_start"), "gap_end")
    edges = times.groupBy(*SERIES_KEYS, "bucket").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    across = edges.withColumn(
        "gap_end", F.lead("first").over(Window.partitionBy(*SERIES_KEYS).orderBy("bucket"))
    ).select(*SERIES_KEYS, F.col("last").alias("gap_start"), "gap_end")
    length = F.try_subtract(F.col("gap_end"), F.col("gap_start"))
    gaps = inside.unionByName(across).withColumn("seconds", length).where(F.col("seconds") > max_step)
    return gaps.select(*SERIES_KEYS, "gap_start", "gap_end", "seconds")


def late_samples(rows_with_arrival: DataFrame, lateness: int = 3600) -> DataFrame:
    """Per series: samples, samples arriving more than ``lateness`` seconds late, and the worst delay.

    A sample's arrival is the earliest arrival among its copies.
    """
    firsts = (
        rows_with_arrival.where(F.col("value").isNotNull())
        .groupBy(*SAMPLE_COLUMNS)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    delay = F.try_subtract(F.unix_seconds("arrived_at"), F.col("time"))
    return firsts.withColumn("delay", delay).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("delay") > lateness, 1)).alias("late"),
        F.max("delay").alias("max_delay"),
    )


def daily_series_summary(samples: DataFrame) -> DataFrame:
    """Per series and UTC day: n, mean, min and max."""
    return samples.withColumn("day", utc_day(F.col("time"))).groupBy(*SERIES_KEYS, "day").agg(
        F.count(F.lit(1)).alias("n"),
        mean("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def validate_measurements(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (accepted rows, rejected rows with a reason).

    Reasons, first that applies: bad_path, null_value, repeat (another copy of the
    same path, time and value arrived no later; exactly one earliest copy is
    accepted). The earliest copy of each repeated sample is found with a partial
    aggregation and joined back, so a sample repeated very often is still split
    over many tasks (the join is eligible for skew splitting). Samples that came
    once take no part in the join.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    # Row ids must stay fixed between the aggregation and the join, so the rows are materialized once.
    rows = feed.select("path", "time", "value", "arrived_at").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    sample = ["path", "time", "value"]
    candidates = rows.where(path_is_valid(F.col("path")) & F.col("value").isNotNull())
    first = candidates.groupBy(*sample).agg(F.min(F.struct("arrived_at", "_row")).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    repeated = first.where("_copies > 1").drop("_copies").checkpoint()
    keyed = rows.join(copied_if_small(repeated), sample, "left")
    # Both results are read from one written copy.
    checked = keyed.withColumn(
        "reason",
        F.when(~path_is_valid(F.col("path")), F.lit("bad_path"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_row") != F.col("_first._row"), F.lit("repeat")),
    ).select("path", "time", "value", "arrived_at", "reason").checkpoint()
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted, rejected


def platform_consistency(samples: DataFrame) -> DataFrame:
    """Platforms ranked per (suite, metric) by steadiness: coefficient of variation, lowest first.

    cv = sample stddev / absolute mean over the platform's pooled samples; platforms without
    a cv (one sample, or a zero mean) get no rank. Ties share a rank.
    """
    stats = samples.groupBy(*PLATFORM_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        mean("value").alias("mean"),
        F.stddev_samp("value").cast("double").alias("stddev"),
    )
    stats = stats.withColumn("cv", F.when(F.col("mean") != 0, F.col("stddev") / F.abs("mean")))
    among = Window.partitionBy("suite", "metric", F.col("cv").isNull()).orderBy("cv")
    rank = F.when(F.col("cv").isNotNull(), F.rank().over(among)).cast("int")
    return stats.withColumn("rank", rank).select(*PLATFORM_KEYS, "n", "mean", "stddev", "cv", "rank")
