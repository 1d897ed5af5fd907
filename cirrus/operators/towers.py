"""Tower record operators: radio and network filters, points, seeds, checks and catalogue."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.sources.towers import TOWER_COLUMNS

POINT_RADIOS = ("GSM", "UMTS")
SEED_RADIOS = ("LTE",)
# Radio types accepted as valid tower records.
KNOWN_RADIOS = ("GSM", "UMTS", "LTE", "CDMA", "NR")


def filter_radio(cells: DataFrame, radios: Sequence[str]) -> DataFrame:
    """Rows whose radio equals a list entry exactly (case-sensitive, untrimmed)."""
    return cells.where(F.col("radio").isin(list(radios)))


def filter_networks(cells: DataFrame, mnc: Sequence[int] | None = None) -> DataFrame:
    """Rows whose net equals a list entry, emitted once per equal entry.

    A code listed twice doubles its rows (and so its weight in means). Without a
    list every row is kept once. The list is folded into literals: an ``isin``
    filter that reaches the scan, and a repeat count only when a code repeats.
    """
    if mnc is None:
        return cells
    times = Counter(int(code) for code in mnc)
    kept = cells.where(F.col("net").isin(list(times)))
    if max(times.values(), default=1) == 1:
        return kept
    repeat: Column = F.lit(1)
    for code, n in times.items():
        if n > 1:
            repeat = F.when(F.col("net") == code, F.lit(n)).otherwise(repeat)
    columns = kept.columns
    return kept.select(*columns, F.explode(F.array_repeat(F.lit(True), repeat)).alias("_copy")).select(*columns)


def _with_position(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def select_points(cells: DataFrame, mnc: Sequence[int] | None = None) -> DataFrame:
    """GSM and UMTS towers with a position as points (x = lon, y = lat); repeats stay."""
    rows = _with_position(filter_networks(filter_radio(cells, POINT_RADIOS), mnc))
    return rows.select(F.col("lon").alias("x"), F.col("lat").alias("y"))


def select_seeds(cells: DataFrame, mnc: Sequence[int] | None = None) -> DataFrame:
    """LTE towers with a position as initial centroids, identified by cell; nothing is merged."""
    rows = _with_position(filter_networks(filter_radio(cells, SEED_RADIOS), mnc))
    return rows.where(F.col("cell").isNotNull()).select(
        F.col("cell").alias("centroid_id"), F.col("lon").alias("cx"), F.col("lat").alias("cy")
    )


def limit_seeds(seeds: DataFrame, k: int | None = None) -> DataFrame:
    """At most k seeds, the first in ascending (centroid_id, cx, cy); all when k is None.

    The ordered limit runs as a per-task top-k followed by a merge of k rows.
    """
    if k is None:
        return seeds
    if k < 1:
        raise ValueError("k must be at least 1")
    return seeds.orderBy("centroid_id", "cx", "cy").limit(k)


def count_seeds(seeds: DataFrame) -> DataFrame:
    """One row: the number of seed rows, repeats counted."""
    return seeds.agg(F.count(F.lit(1)).alias("n"))


def rejection_reason(cells: DataFrame) -> Column:
    """First reason that makes a tower row unusable, or null for a usable row."""
    lon, lat = F.col("lon"), F.col("lat")
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit("null_position"))
        .when((lon == 0) & (lat == 0), F.lit("zero_position"))
        .when((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90) | F.isnan(lon) | F.isnan(lat), F.lit("out_of_range"))
        .when(~F.coalesce(F.col("radio").isin(list(KNOWN_RADIOS)), F.lit(False)), F.lit("unknown_radio"))
    )


def validate_towers(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tower rows into (accepted rows, rejected rows with a ``reason`` column)."""
    labelled = cells.withColumn("reason", rejection_reason(cells))
    accepted = labelled.where(F.col("reason").isNull()).drop("reason")
    rejected = labelled.where(F.col("reason").isNotNull())
    return accepted, rejected


def normalized_radio() -> Column:
    return F.upper(F.trim(F.col("radio")))


TOWER_IDENTITY = ("radio", "mcc", "net", "area", "cell", "unit")


def latest_towers(cells: DataFrame) -> DataFrame:
    """One current record per tower identity, the one with the greatest ``updated``.

    Identity is (normalised radio, mcc, net, area, cell, unit), null units equal.
    The winner is the maximum of (updated, remaining columns), so ties resolve the
    same way however the rows are split, and merging a catalogue with new records
    equals rebuilding it. The maximum is a partial aggregate, combined per task
    before the shuffle.
    """
    rest = [c for c in TOWER_COLUMNS if c not in TOWER_IDENTITY and c != "updated"]
    keyed = cells.withColumn("radio", normalized_radio())
    best = keyed.groupBy(*TOWER_IDENTITY).agg(
        F.max(F.struct(F.col("updated"), *[F.col(c) for c in rest])).alias("_best")
    )
    return best.select(
        *[F.col(c) for c in TOWER_IDENTITY],
        *[F.col(f"_best.{c}").alias(c) for c in rest],
        F.col("_best.updated").alias("updated"),
    ).select(*TOWER_COLUMNS)


def tower_density(cells: DataFrame) -> DataFrame:
    """Rows, distinct cells and rows with a position per (mcc, net, area, radio)."""
    return (
        cells.withColumn("radio", normalized_radio())
        .groupBy("mcc", "net", "area", "radio")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("cell").alias("cells"),
            F.count(F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), 1)).alias("with_position"),
        )
    )
