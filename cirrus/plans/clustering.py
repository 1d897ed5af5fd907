"""Clustering jobs over the tower table: GSM and UMTS points around LTE seeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.operators import clustering as km
from cirrus.operators import coverage, gaps
from cirrus.operators import towers as tw
from cirrus.plans.towers import cells, upsert_catalogue
from cirrus.session import checkpoint_root, workspace
from cirrus.sources import delimited, versions

log = logging.getLogger(__name__)

CLUSTERED_SCHEMA = T.StructType(
    [
        T.StructField("centroid_id", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)


def cluster_towers(
    records: DataFrame,
    mnc: Sequence[int] | None = None,
    k: int | None = None,
    iterations: int = 10,
    sink: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Labelled points (centroid_id, x, y) of the tower clustering with its parameters.

    With a cap, the seed count before capping is logged, as the job reports it.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    if k is not None and k < 1:
        raise ValueError("k must be at least 1")
    points = tw.select_points(records, mnc)
    seeds = tw.select_seeds(records, mnc)
    if k is not None:
        log.warning("seeds before the cap of %d: %d", k, tw.count_seeds(seeds).first().n)
        seeds = tw.limit_seeds(seeds, k)
    return km.cell_cluster(points, seeds, iterations, sink=sink)


def cluster_to_csv(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    mnc: Sequence[int] | None = None,
    k: int | None = None,
    iterations: int = 10,
    single_file: bool = True,
) -> DataFrame:
    """Run the clustering and write centroid_id,x,y as headerless CSV; returns the written rows."""
    cluster_towers(records, mnc, k, iterations, sink=lambda df: delimited.write_csv(df, output, single_file=single_file))
    return delimited.read_csv(spark, output, CLUSTERED_SCHEMA)


def cell_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship clustering: all networks, no cap, 10 rounds; written as one CSV file."""
    return cluster_to_csv(spark, cells(spark, tables_dir), workspace(spark, "cell_cluster"))


def cell_cluster_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering restricted to networks 2 and 7."""
    return cluster_to_csv(spark, cells(spark, tables_dir), workspace(spark, "cell_cluster"), mnc=[2, 7])


def cell_cluster_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering with at most 500 seeds."""
    return cluster_to_csv(spark, cells(spark, tables_dir), workspace(spark, "cell_cluster"), k=500)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean position of every final cluster of the flagship clustering."""
    return km.cluster_sizes(cell_cluster(spark, tables_dir))


def format_cluster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed '(id,x y)' lines of the flagship clustering."""
    return km.format_cluster_lines(cluster_towers(cells(spark, tables_dir)))


def fit_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids after 10 rounds from the LTE seeds."""
    records = cells(spark, tables_dir)
    return km.fit_table(tw.select_points(records), tw.select_seeds(records), iterations=10)


def cluster_cost_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters and total squared distance of each of the 11 assignments of the flagship run."""
    records = cells(spark, tables_dir)
    stats = km.cost_by_round(tw.select_points(records), tw.select_seeds(records), iterations=10)
    rows = [(s.round, s.clusters, s.sse) for s in stats]
    return spark.createDataFrame(rows, "round int, clusters bigint, sse double")


def cluster_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters and total squared distance with at most 1000, 2500 and 5000 seeds, and with all (k = 0).

    Towers with an infinite or NaN coordinate are left out.
    """
    infinite = [float("inf"), float("-inf"), float("nan")]
    records = cells(spark, tables_dir).where(~F.col("lon").isin(infinite) & ~F.col("lat").isin(infinite))
    found = km.cost_by_cap(tw.select_points(records), tw.select_seeds(records), [1000, 2500, 5000], iterations=10)
    return spark.createDataFrame([(c.k, c.seeds, c.clusters, c.sse) for c in found], "k int, seeds bigint, clusters bigint, sse double")


def refresh_tower_clusters(spark: SparkSession, records: DataFrame, catalogue: str, quarantine: str, output: str) -> DataFrame:
    """Bring the tower catalogue up to date with ``records`` and publish its towers with their clusters.

    Unusable records go to ``quarantine`` with a reason, each once, the others are merged into
    the catalogue by tower identity. All its GSM and UMTS towers are then clustered around its
    LTE towers and published at ``output``. All three are versioned tables, and a second run
    with the same records leaves their contents as they are. Returns the published rows.
    """
    def publish_next(rows: DataFrame, table: str) -> None:
        newest = versions.latest(spark, table)
        versions.publish(rows, table, newest["version"] + 1 if newest else 0)

    accepted, rejected = tw.validate_towers(records)
    if versions.latest(spark, quarantine) is not None:
        rejected = rejected.unionByName(versions.read_latest(spark, quarantine))
    publish_next(rejected.distinct(), quarantine)
    current = spark.read.parquet(upsert_catalogue(spark, accepted, catalogue))

    def publish(labels: DataFrame) -> None:
        # Towers at one position share their nearest centroid.
        by_position = labels.groupBy(F.col("x").alias("lon"), F.col("y").alias("lat")).agg(F.min("centroid_id").alias("centroid_id"))
        towers = tw.filter_radio(current, tw.POINT_RADIOS).select(*tw.TOWER_IDENTITY, "lon", "lat")
        labelled = towers.join(by_position, ["lon", "lat"]).select(*tw.TOWER_IDENTITY, "lon", "lat", "centroid_id")
        publish_next(labelled, output)

    cluster_towers(current, sink=publish)
    return versions.read_latest(spark, output)


def tower_cluster_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current GSM and UMTS tower with its cluster, from raw records and an empty catalogue."""
    out = workspace(spark, "tower_clusters")
    return refresh_tower_clusters(spark, cells(spark, tables_dir), f"{out}/catalogue", f"{out}/quarantine", f"{out}/clusters")


def tower_cluster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent of every final cluster and the share of its points within 0.02 degrees of its centroid."""
    infinite = [float("inf"), float("-inf"), float("nan")]
    records = cells(spark, tables_dir).where(~F.col("lon").isin(infinite) & ~F.col("lat").isin(infinite))
    return coverage.cluster_coverage(tw.select_points(records), tw.select_seeds(records), radius=0.02, iterations=10)


def lte_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas whose GSM and UMTS towers have no LTE tower within 0.02 degrees.

    Of each area: the number of its towers, and the tower farthest from any LTE tower, where a
    new one is needed most. Only the current record of every tower counts.
    """
    accepted, _ = tw.validate_towers(cells(spark, tables_dir))
    checkpoint_root(spark)
    current = tw.latest_towers(accepted).select("radio", F.col("lon").alias("x"), F.col("lat").alias("y")).checkpoint()
    found = gaps.coverage_gaps(tw.filter_radio(current, tw.POINT_RADIOS), tw.filter_radio(current, ["LTE"]), radius=0.02)
    return found.select(F.col("x").alias("lon"), F.col("y").alias("lat"), F.col("n").alias("towers"), "distance")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = cells(spark, tables_dir)
    return km.label_with_seeds(tw.select_points(records), tw.select_seeds(records))


def assign_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point labelled with its nearest seed."""
    return _labelled(spark, tables_dir).select("x", "y", "centroid_id")


def with_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its nearest seed and the distance to it."""
    return _labelled(spark, tables_dir)


def cluster_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate sums and point counts per seed id after one assignment."""
    return km.cluster_sums(assign_nearest(spark, tables_dir))


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids after one update from the seeds."""
    return km.update_centroids(assign_nearest(spark, tables_dir))


def project_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points flattened to (centroid_id, x, y)."""
    return km.project_assignments(assign_nearest(spark, tables_dir))


# ---------------------------------------------------------------------------
# Oracle statements (DuckDB). The rounds are unrolled as materialized steps.

_POINTS = "radio IN ('GSM', 'UMTS') AND lon IS NOT NULL AND lat IS NOT NULL"
_SEEDS = "radio = 'LTE' AND lon IS NOT NULL AND lat IS NOT NULL AND cell IS NOT NULL"
_DIST = "sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy))"


def _source(condition: str, mnc: Sequence[int] | None) -> str:
    if mnc is None:
        return f"towers t WHERE {condition}"
    codes = ", ".join(f"({int(m)})" for m in mnc)
    return f"towers t JOIN (VALUES {codes}) AS m(code) ON t.net = m.code WHERE {condition}"


def _assign_step(name: str, centroids: str) -> str:
    return (
        f"{name} AS MATERIALIZED (SELECT p.pid, any_value(p.x) AS x, any_value(p.y) AS y, "
        f"coalesce(arg_min(c.id, ({_DIST}, c.id)) FILTER (WHERE {_DIST} < 1.7976931348623157e308), -1)::INT AS id, "
        f"min({_DIST}) FILTER (WHERE {_DIST} < 1.7976931348623157e308) AS d "
        f"FROM points p LEFT JOIN {centroids} c ON TRUE GROUP BY p.pid)"
    )


def kmeans_sql(iterations: int = 10, mnc: Sequence[int] | None = None, k: int | None = None, select: str = "points") -> str:
    """SQL for the clustering; ``select`` picks labelled points, centroids, cost or one-round views."""
    cap = f" ORDER BY id, cx, cy LIMIT {k}" if k is not None else ""
    steps = [
        f"points AS MATERIALIZED (SELECT row_number() OVER () AS pid, lon AS x, lat AS y FROM {_source(_POINTS, mnc)})",
        f"c0 AS MATERIALIZED (SELECT * FROM (SELECT cell AS id, lon AS cx, lat AS cy FROM {_source(_SEEDS, mnc)}){cap})",
    ]
    for r in range(1, iterations + 2):
        steps.append(_assign_step(f"a{r}", f"c{r - 1}"))
        if r <= iterations:
            steps.append(f"c{r} AS MATERIALIZED (SELECT id, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy FROM a{r} GROUP BY id)")
    last = iterations + 1
    bodies = {
        "points": f"SELECT id AS centroid_id, x, y FROM a{last}",
        "centroids": f"SELECT id AS centroid_id, cx, cy FROM c{iterations}",
        "sizes": f"SELECT id AS centroid_id, count(*)::BIGINT AS n, avg(x) AS cx, avg(y) AS cy FROM a{last} GROUP BY id",
        "cost": " UNION ALL ".join(
            f"SELECT {r}::INT AS round, count(DISTINCT id)::BIGINT AS clusters, sum(d * d) AS sse FROM a{r}"
            for r in range(1, last + 1)
        ),
        "assigned": "SELECT x, y, id AS centroid_id FROM a1",
        "distance": "SELECT x, y, id AS centroid_id, d AS distance FROM a1",
        "sums": "SELECT id AS centroid_id, sum(x) AS sum_x, sum(y) AS sum_y, count(*)::BIGINT AS n FROM a1 GROUP BY id",
        "update": "SELECT id AS centroid_id, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy FROM a1 GROUP BY id",
        "projected": "SELECT id AS centroid_id, x, y FROM a1",
    }
    if select in ("assigned", "distance", "sums", "update", "projected"):
        steps = steps[:3]
    return "WITH " + ",\n".join(steps) + "\n" + bodies[select]


CELL_CLUSTER_SQL = kmeans_sql(10)
CELL_CLUSTER_NETWORKS_SQL = kmeans_sql(10, mnc=[2, 7])
CELL_CLUSTER_CAPPED_SQL = kmeans_sql(10, k=500)
FIT_CENTROIDS_SQL = kmeans_sql(10, select="centroids")
CLUSTER_SIZES_SQL = kmeans_sql(10, select="sizes")
CLUSTER_COST_BY_ROUND_SQL = kmeans_sql(10, select="cost")
ASSIGN_NEAREST_SQL = kmeans_sql(0, select="assigned")
WITH_DISTANCE_SQL = kmeans_sql(0, select="distance")
CLUSTER_SUMS_SQL = kmeans_sql(0, select="sums")
UPDATE_CENTROIDS_SQL = kmeans_sql(0, select="update")
PROJECT_ASSIGNMENTS_SQL = kmeans_sql(0, select="projected")

_FINITE = "(SELECT * FROM towers WHERE isfinite(lon) AND isfinite(lat)) t"
_SEED_ROWS = f"(SELECT count(*) FROM {_FINITE} WHERE {_SEEDS})"
CLUSTER_COST_BY_K_SQL = " UNION ALL ".join(
    f"SELECT {k or 0}::INT AS k, least({k or _SEED_ROWS}, {_SEED_ROWS})::BIGINT AS seeds, clusters, coalesce(sse, 0) AS sse "
    f"FROM ({kmeans_sql(10, k=k, select='cost').replace('towers t', _FINITE)}) WHERE round = 11"
    for k in (1000, 2500, 5000, None)
)
_CURRENT = """(SELECT * FROM towers
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0) AND radio IN ('GSM', 'UMTS', 'LTE', 'CDMA', 'NR')
QUALIFY row_number() OVER (PARTITION BY radio, mcc, net, area, cell, unit ORDER BY updated DESC, lon DESC, lat DESC) = 1) t"""
TOWER_CLUSTER_REFRESH_SQL = f"""
SELECT radio, mcc, net, area, cell, unit, lon, lat, centroid_id FROM {_CURRENT}
JOIN (SELECT DISTINCT * FROM ({kmeans_sql(10).replace('towers t', _CURRENT)})) c ON t.lon = c.x AND t.lat = c.y
WHERE {_POINTS}
"""
_GAP_LINK = "sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat))"
LTE_COVERAGE_GAPS_SQL = f"""
WITH RECURSIVE towers_now AS MATERIALIZED (SELECT radio, lon, lat FROM {_CURRENT}),
lte AS MATERIALIZED (SELECT DISTINCT lon, lat FROM towers_now WHERE radio = 'LTE'),
spots AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY lon, lat) AS id, * FROM (
    SELECT a.lon, a.lat, a.n, min({_GAP_LINK}) AS distance
    FROM (SELECT lon, lat, count(*) AS n FROM towers_now WHERE radio IN ('GSM', 'UMTS') GROUP BY ALL) a LEFT JOIN lte b ON TRUE
    GROUP BY ALL)
  WHERE distance IS NULL OR distance > 0.02),
links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM spots a JOIN spots b
  ON b.lon BETWEEN a.lon - 0.021 AND a.lon + 0.021 AND {_GAP_LINK} <= 0.02),
gaps(id, gap) USING KEY (id) AS (
  SELECT id, id FROM spots
  UNION
  SELECT l.b, min(g.gap) FROM gaps g JOIN links l ON l.a = g.id JOIN recurring.gaps known ON known.id = l.b
  WHERE g.gap < known.gap GROUP BY l.b)
SELECT first(lon ORDER BY distance DESC, lon, lat) AS lon, first(lat ORDER BY distance DESC, lon, lat) AS lat,
       sum(n)::BIGINT AS towers, max(distance) AS distance
FROM spots JOIN gaps USING (id) GROUP BY gap
"""
