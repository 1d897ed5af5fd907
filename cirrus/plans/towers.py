"""Tower table jobs: typed scan, filters, point and seed selection, checks and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import towers as ops
from cirrus.session import table_path, workspace
from cirrus.sources import versions
from cirrus.sources.towers import TOWER_COLUMNS, TOWER_SCHEMA
from cirrus.sources.towers import read_cells as read_tower_records


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tower_records(spark, table_path(tables_dir, "towers"))


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tower record, typed by the fixed 14-column schema."""
    return cells(spark, tables_dir)


def filter_radio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower rows whose radio is exactly GSM or UMTS."""
    return ops.filter_radio(cells(spark, tables_dir), ["GSM", "UMTS"])


def filter_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower rows of networks 1, 1 and 2: net 1 rows twice, net 2 rows once."""
    return ops.filter_networks(cells(spark, tables_dir), [1, 1, 2])


def select_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GSM and UMTS towers with a position, as (x, y)."""
    return ops.select_points(cells(spark, tables_dir))


def select_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTE towers with a position, as (centroid_id, cx, cy)."""
    return ops.select_seeds(cells(spark, tables_dir))


def limit_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 seeds in (centroid_id, cx, cy) order."""
    return ops.limit_seeds(ops.select_seeds(cells(spark, tables_dir)), k=100)


def count_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of seed rows."""
    return ops.count_seeds(ops.select_seeds(cells(spark, tables_dir)))


def validate_towers_into(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable tower rows to ``clean_path`` and rejected rows with a reason to ``quarantine_path``."""
    accepted, rejected = ops.validate_towers(records)
    accepted.write.mode("errorifexists").parquet(clean_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)


def validate_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined tower rows with the reason they were rejected."""
    out = workspace(spark, "validate_towers")
    validate_towers_into(cells(spark, tables_dir), f"{out}/towers_clean", f"{out}/towers_quarantine")
    return spark.read.parquet(f"{out}/towers_quarantine")


def upsert_catalogue(spark: SparkSession, records: DataFrame, catalogue: str) -> str:
    """Merge tower records into the catalogue at ``catalogue`` by tower identity.

    Every merge reads the newest version, keeps the latest record per identity over it and
    the new records, and publishes the result as the next version. Of two merges that run at
    once the second is refused, since it would lose the records of the first. Returns the
    new version's path.
    """
    current = versions.latest(spark, catalogue)
    merged = records.select(*TOWER_COLUMNS)
    if current is not None:
        merged = spark.read.schema(TOWER_SCHEMA).parquet(f"{catalogue}/{current['folder']}").unionByName(merged)
    next_version = current["version"] + 1 if current else 0
    return versions.publish(ops.latest_towers(merged), catalogue, next_version, refuse_second=current is not None)


def latest_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tower catalogue built by upserting all records into an empty catalogue."""
    catalogue = workspace(spark, "tower_catalogue")
    return spark.read.parquet(upsert_catalogue(spark, cells(spark, tables_dir), catalogue))


def tower_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct cells and positioned rows per (mcc, net, area, normalised radio)."""
    return ops.tower_density(cells(spark, tables_dir))


TOWER_COLS_SQL = ", ".join(TOWER_COLUMNS)
READ_CELLS_SQL = f"SELECT {TOWER_COLS_SQL} FROM towers"
FILTER_RADIO_SQL = f"SELECT {TOWER_COLS_SQL} FROM towers WHERE radio IN ('GSM', 'UMTS')"
FILTER_NETWORKS_SQL = (
    f"SELECT {', '.join('t.' + c for c in TOWER_COLUMNS)} FROM towers t "
    "JOIN (VALUES (1), (1), (2)) AS m(code) ON t.net = m.code"
)
SELECT_POINTS_SQL = (
    "SELECT lon AS x, lat AS y FROM towers WHERE radio IN ('GSM', 'UMTS') AND lon IS NOT NULL AND lat IS NOT NULL"
)
SELECT_SEEDS_SQL = (
    "SELECT cell AS centroid_id, lon AS cx, lat AS cy FROM towers "
    "WHERE radio = 'LTE' AND lon IS NOT NULL AND lat IS NOT NULL AND cell IS NOT NULL"
)
LIMIT_SEEDS_SQL = f"SELECT * FROM ({SELECT_SEEDS_SQL}) ORDER BY centroid_id, cx, cy LIMIT 100"
COUNT_SEEDS_SQL = f"SELECT count(*)::BIGINT AS n FROM ({SELECT_SEEDS_SQL})"
VALIDATE_TOWERS_SQL = f"""
SELECT * FROM (
  SELECT {TOWER_COLS_SQL},
    CASE WHEN lon IS NULL OR lat IS NULL THEN 'null_position'
         WHEN lon = 0 AND lat = 0 THEN 'zero_position'
         WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 OR isnan(lon) OR isnan(lat) THEN 'out_of_range'
         WHEN radio IS NULL OR radio NOT IN ('GSM', 'UMTS', 'LTE', 'CDMA', 'NR') THEN 'unknown_radio'
    END AS reason
  FROM towers) WHERE reason IS NOT NULL
"""
TOWER_DENSITY_SQL = """
SELECT mcc, net, area, upper(trim(radio)) AS radio, count(*)::BIGINT AS rows,
       count(DISTINCT cell)::BIGINT AS cells,
       count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL)::BIGINT AS with_position
FROM towers GROUP BY ALL
"""
LATEST_TOWER_IDENTITY_SQL = """
SELECT upper(trim(radio)) AS radio, mcc, net, area, cell, unit, max(updated) AS updated
FROM towers GROUP BY ALL
"""
