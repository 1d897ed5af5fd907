"""Column expressions for benchmark series: identity from a file path, and exact medians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# <suite>/<node>/<platform>-<metric>.csv: three parts, the file split at its first
# hyphen, platform and metric non-empty; the metric may itself hold hyphens.
PATH_PATTERN = r"^([^/]*)/([^/]*)/([^/-]+)-([^/]+)\.csv\z"
SERIES_KEYS = ["suite", "node", "platform", "metric"]


def path_is_valid(path: Column) -> Column:
    return F.coalesce(path.rlike(PATH_PATTERN), F.lit(False))


def path_part(path: Column, index: int) -> Column:
    """Part 1..4 (suite, node, platform, metric) of a well-formed series path."""
    return F.regexp_extract(path, PATH_PATTERN, index)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    days = (epoch_seconds - F.pmod(epoch_seconds, F.lit(86400))) / F.lit(86400)
    return F.date_from_unix_date(days.try_cast("int"))


def mean(column: str) -> Column:
    """Aggregate: mean of a decimal column as a double, from its exact decimal sum."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))
