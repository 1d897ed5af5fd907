"""Jobs over ``node_history``, the long series of watched nodes: lasting and shared changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import history as ops
from cirrus.operators.series import clean_samples
from cirrus.plans.series import LOAD_MEASUREMENTS_SQL
from cirrus.session import table_path
from cirrus.sources.measurements import FEED_SCHEMA, load_measurements


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null samples of the watched nodes' well-formed series."""
    return clean_samples(load_measurements(spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "node_history"))))


def series_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting shifts of more than 5% in the level of a series, as a changed machine causes them."""
    return ops.change_points(samples(spark, tables_dir), threshold=0.05)


def shared_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which most benchmarks of a node were over 3% slower than usual, as under a busy neighbour."""
    return ops.shared_slowdowns(samples(spark, tables_dir), threshold=0.03)


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmarks of a platform rise and fall together."""
    return ops.metric_correlations(samples(spark, tables_dir))


def daily_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each series depends on the time of day, and its worst hour."""
    return ops.daily_rhythm(samples(spark, tables_dir))


# ---------------------------------------------------------------------------
# Oracle statements (DuckDB).

_LOADED = LOAD_MEASUREMENTS_SQL.replace("FROM measurements", "FROM node_history")
_SAMPLES = f"(SELECT DISTINCT * FROM ({_LOADED}) WHERE value IS NOT NULL)"
_KEYS = "suite, node, platform, metric"
_HOUR = "make_timestamp((time - ((time % 3600) + 3600) % 3600) * 1000000)"
_NUMBERED = f"""
p AS (SELECT *, row_number() OVER w AS pos,
             list(value) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS former,
             list(value) OVER (w ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS latter
      FROM {_SAMPLES} WINDOW w AS (PARTITION BY {_KEYS} ORDER BY time, value)),
m AS (SELECT *, (list_sort(former)[12] + list_sort(former)[13]) * 0.5 AS before,
             (list_sort(latter)[12] + list_sort(latter)[13]) * 0.5 AS after FROM p WHERE len(former) = 24)
"""
SERIES_CHANGE_POINTS_SQL = f"""
WITH {_NUMBERED},
c AS (SELECT *, after > before AS rises, list_sum(list_transform(former, lambda v: abs(v - before)))
             + list_sum(list_transform(latter, lambda v: abs(v - after))) AS misfit
      FROM m WHERE len(latter) = 24 AND abs(after - before) > 0.05 * abs(before)),
r AS (SELECT *, pos - row_number() OVER (PARTITION BY {_KEYS}, rises ORDER BY pos) AS run FROM c)
SELECT {_KEYS}, time, before::DECIMAL(19,4) AS before, after::DECIMAL(19,4) AS after FROM r
QUALIFY row_number() OVER (PARTITION BY {_KEYS}, rises, run ORDER BY misfit, pos) = 1
"""
SHARED_SLOWDOWNS_SQL = f"""
WITH {_NUMBERED},
h AS (SELECT {_KEYS}, {_HOUR} AS hour,
             bool_or(CASE WHEN metric IN ('mem', 'fork') THEN value > 1.03 * before ELSE value < 0.97 * before END) AS slow
      FROM m GROUP BY ALL)
SELECT suite, node, hour, count(*)::BIGINT AS measured, count(*) FILTER (WHERE slow)::BIGINT AS slow
FROM h GROUP BY suite, node, hour HAVING count(*) FILTER (WHERE h.slow) >= 2 AND 2 * count(*) FILTER (WHERE h.slow) > count(*)
"""
METRIC_CORRELATIONS_SQL = f"""
WITH h AS (SELECT {_KEYS}, {_HOUR} AS hour, avg(value)::DOUBLE AS mean FROM {_SAMPLES} GROUP BY ALL)
SELECT a.suite, a.node, a.platform, a.metric AS metric_a, b.metric AS metric_b, count(*)::BIGINT AS n,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS corr
FROM h a JOIN h b ON a.suite = b.suite AND a.node = b.node AND a.platform = b.platform AND a.hour = b.hour AND a.metric < b.metric
GROUP BY ALL
"""
DAILY_RHYTHM_SQL = f"""
WITH d AS (SELECT *, epoch_ms(time * 1000)::DATE AS day, ((time % 86400 + 86400) % 86400) // 3600 AS hour FROM {_SAMPLES}),
m AS (SELECT {_KEYS}, day, (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5))::DOUBLE / 2 AS median FROM d GROUP BY ALL),
l AS (SELECT {_KEYS}, hour::INT AS hour, value::DOUBLE / median AS level FROM d JOIN m USING ({_KEYS}, day) WHERE median > 0),
h AS (SELECT {_KEYS}, hour, count(*) AS c, avg(level) AS mean, var_pop(level) * count(*) AS within FROM l GROUP BY ALL),
t AS (SELECT {_KEYS}, count(*)::BIGINT AS n, var_samp(level) AS total, min(level) < max(level) AS varies FROM l GROUP BY ALL),
w AS (SELECT {_KEYS}, count(*) AS h, sum(within) AS within,
             arg_min(hour, (CASE WHEN metric IN ('mem', 'fork') THEN -mean ELSE mean END, hour)) AS worst_hour,
             CASE WHEN metric IN ('mem', 'fork') THEN max(mean) ELSE min(mean) END AS worst_level FROM h GROUP BY {_KEYS})
SELECT {_KEYS}, n, worst_hour, worst_level, CASE WHEN n > h AND varies THEN 1 - (within / (n - h)) / total END AS strength
FROM t JOIN w USING ({_KEYS})
"""
