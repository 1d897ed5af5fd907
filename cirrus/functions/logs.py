"""Column expressions that read figures out of benchmark tool output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE = "decimal(18,3)"
# Unsigned decimal number with optional fraction, as printed by the tools.
NUMBER = r"[0-9]+(?:[.][0-9]+)?"
# A plain signed decimal number and nothing else.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)$"


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def trimmed(line: Column) -> Column:
    """The line without surrounding blanks, tabs and carriage returns."""
    return F.regexp_replace(line, "^[ \t\r]+|[ \t\r]+\\z", "")


def field(line: Column, n: int) -> Column:
    """Field ``n`` (from 1) after turning every run of blanks and tabs into one space.

    Field 1 is empty when the line starts with a blank; a missing field is ''.
    """
    return F.split_part(F.regexp_replace(line, "[ \t]+", " "), F.lit(" "), F.lit(n))


def as_value(text: Column) -> Column:
    """Text read as a decimal(18,3) value, null when it is not a number."""
    return text.try_cast(VALUE)


def plain_value(text: Column) -> Column:
    """Text read as a decimal(18,3) value only when it is a plain decimal number."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(VALUE))


def half_up(amount: Column) -> Column:
    """Round to one decimal, half away from zero, as a decimal(18,3) value (null if it does not fit)."""
    return F.round(amount, 1).try_cast(VALUE)


def last_line_where(line: Column, line_no: Column, condition: Column) -> Column:
    """Aggregate: the line with the greatest line number among lines meeting ``condition``."""
    return F.max_by(line, F.when(condition, line_no))


def dd_rate_kb(line: Column) -> Column:
    """kB/s from a dd 'copied' line: the last two blank-separated fields are number and unit."""
    parts = F.split(trimmed(line), "[ \t]+")
    number = F.try_element_at(parts, F.lit(-2)).try_cast("decimal(24,6)")
    unit = F.try_element_at(parts, F.lit(-1))
    scale = (
        F.when(unit == "kB/s", F.lit(1))
        .when(unit == "MB/s", F.lit(1000))
        .when(unit == "GB/s", F.lit(1000000))
    )
    return half_up(number * scale)


def fio_read_kb(read_line: Column, aggrb_line: Column, factor: int = 1250) -> Column:
    """kB/s from fio output.

    From a 'READ: bw=' line: the token after 'bw=' up to a blank, comma or
    parenthesis; MiB/s is multiplied by ``factor``, KiB/s first divided by 1024,
    GiB/s first multiplied by 1024; other units give null. Without such a line, an
    'aggrb=' line gives the number before KB/s unchanged.
    """
    token = F.regexp_extract(read_line, "bw=([^ ,(]*)", 1)
    number = F.regexp_extract(token, f"^({NUMBER})(?:KiB|MiB|GiB)/s\\z", 1).try_cast("decimal(24,6)")
    unit = F.regexp_extract(token, f"^{NUMBER}(KiB|MiB|GiB)/s\\z", 1)
    # Exact multipliers: 1/1024, 1 and 1024 MiB per unit, times the factor.
    per_mib = (
        F.when(unit == "KiB", F.lit(factor / 1024).cast("decimal(20,9)"))
        .when(unit == "MiB", F.lit(factor).cast("decimal(20,9)"))
        .when(unit == "GiB", F.lit(factor * 1024).cast("decimal(20,9)"))
    )
    from_read = half_up(number * per_mib)
    from_aggrb = half_up(F.regexp_extract(aggrb_line, f"aggrb=({NUMBER})KB/s", 1).try_cast("decimal(24,6)"))
    return F.when(read_line.isNotNull(), from_read).otherwise(from_aggrb)


def fio_write_iops(line: Column) -> Column:
    """IOPS from a 'write: IOPS=' line: text up to the next comma, a number with an optional k."""
    token = F.regexp_extract(line, "write: IOPS=([^,]*)", 1)
    number = F.regexp_extract(token, f"^({NUMBER})k?\\z", 1).try_cast("decimal(24,6)")
    scale = F.when(token.endswith("k"), F.lit(1000)).otherwise(F.lit(1))
    return (number * scale).try_cast(VALUE)


def millis_floor(ns: Column) -> Column:
    """Whole milliseconds of a nanosecond clock reading, rounded down, in exact integers."""
    return F.floor(ns.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(20,0)")


def clock_seconds(start_ns: Column, end_ns: Column) -> Column:
    """Seconds between two nanosecond readings after cutting both to whole milliseconds."""
    return ((millis_floor(end_ns) - millis_floor(start_ns)) / F.lit(1000)).cast(VALUE)


def transfer_seconds(time_total: Column) -> Column:
    """Download time as decimal seconds, accepting a decimal comma; null when unreadable."""
    return F.translate(time_total, ",", ".").try_cast("decimal(24,9)")
