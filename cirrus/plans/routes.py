"""Load-balancing test reports over the request log (``replies``) and expected replicas (``deployments``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import routes as ops
from cirrus.session import table_path, workspace


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "replies"))


def _deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "deployments"))


def replica_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment: responders and pairings seen against expected replicas, with pass or fail."""
    return ops.replica_coverage(_replies(spark, tables_dir), _deployments(spark, tables_dir))


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct frontend-to-backend routes."""
    return ops.distinct_routes(_replies(spark, tables_dir))


def backend_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly each deployment spreads requests over its backends."""
    return ops.backend_balance(_replies(spark, tables_dir))


def route_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per frontend and backend pair of each deployment."""
    return ops.route_matrix(_replies(spark, tables_dir))


def failed_requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly failed requests per deployment."""
    return ops.failed_requests_by_hour(_replies(spark, tables_dir))


def unparsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests without a usable reply, also written to a quarantine table."""
    out = workspace(spark, "reply_quarantine")
    ops.unparsed_replies(_replies(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Oracle statements (DuckDB).

_TRIM = "regexp_replace(reply, '^\\s+|\\s+$', '', 'g')"
_FORM = "'Hello! You are (\\S+) and requested (\\S+) from (\\S+) \\((\\S+)\\)'"
_OK = f"coalesce(regexp_full_match({_TRIM}, {_FORM}), false)"
_PARSED = (
    f"(SELECT *, regexp_extract({_TRIM}, {_FORM}, 1) AS client_ip, regexp_extract({_TRIM}, {_FORM}, 2) AS path, "
    f"regexp_extract({_TRIM}, {_FORM}, 3) AS server_ip, regexp_extract({_TRIM}, {_FORM}, 4) AS backend, "
    f"{_TRIM} AS text FROM replies WHERE {_OK})"
)
REPLICA_COVERAGE_SQL = f"""
WITH c AS (
  SELECT deployment, count(*) AS requests, count(DISTINCT frontend) AS frontends,
         count(DISTINCT CASE WHEN {_OK} THEN regexp_extract({_TRIM}, {_FORM}, 4) END) AS backends,
         count(DISTINCT CASE WHEN {_OK} THEN {_TRIM} END) AS reply_texts,
         count(DISTINCT CASE WHEN {_OK} THEN (regexp_extract({_TRIM}, {_FORM}, 1), regexp_extract({_TRIM}, {_FORM}, 4)) END) AS pairings
  FROM replies GROUP BY deployment)
SELECT d.deployment, coalesce(c.requests, 0)::BIGINT AS requests, coalesce(c.frontends, 0)::BIGINT AS frontends,
       coalesce(c.backends, 0)::BIGINT AS backends, coalesce(c.reply_texts, 0)::BIGINT AS reply_texts,
       coalesce(c.pairings, 0)::BIGINT AS pairings,
       coalesce(c.frontends, 0) = d.frontends AND coalesce(c.backends, 0) = d.backends
         AND coalesce(c.pairings, 0) = d.frontends * d.backends AS passed
FROM deployments d LEFT JOIN c USING (deployment)
"""
DISTINCT_ROUTES_SQL = f"SELECT DISTINCT deployment, client_ip, path, server_ip, backend FROM {_PARSED}"
BACKEND_BALANCE_SQL = f"""
SELECT deployment, backend, n, n / sum(n) OVER (PARTITION BY deployment) AS share,
       n / sum(n) OVER (PARTITION BY deployment) * count(*) OVER (PARTITION BY deployment) AS ratio_to_even
FROM (SELECT deployment, backend, count(*)::BIGINT AS n FROM {_PARSED} GROUP BY ALL)
"""
ROUTE_MATRIX_SQL = f"SELECT deployment, frontend, backend, count(*)::BIGINT AS n FROM {_PARSED} GROUP BY ALL"
FAILED_REQUESTS_BY_HOUR_SQL = f"""
SELECT deployment, date_trunc('hour', sent_at) AS hour, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE NOT {_OK})::BIGINT AS failed,
       count(*) FILTER (WHERE NOT {_OK}) / count(*) AS rate
FROM replies GROUP BY ALL
"""
UNPARSED_REPLIES_SQL = f"""
SELECT request_id, deployment, frontend, reply, CASE WHEN reply IS NULL THEN 'timeout' ELSE 'unparsed' END AS reason
FROM replies WHERE NOT {_OK}
"""
