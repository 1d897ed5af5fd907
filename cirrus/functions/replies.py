"""Column expressions for the replies of the load-balancing test service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected reply text, with four blank-free parts: client address, requested path,
# serving address and serving pod.
REPLY_PATTERN = r"^Hello! You are (\S+) and requested (\S+) from (\S+) \((\S+)\)\z"
REPLY_PARTS = ["client_ip", "path", "server_ip", "backend"]


def trimmed_reply(reply: Column) -> Column:
    """The reply without surrounding white space."""
    return F.regexp_replace(reply, r"^\s+|\s+\z", "")


def reply_parses(reply: Column) -> Column:
    """True when the trimmed reply has the expected form; false for null replies."""
    return F.coalesce(trimmed_reply(reply).rlike(REPLY_PATTERN), F.lit(False))


def reply_part(reply: Column, name: str) -> Column:
    """One named part of a parsed reply."""
    return F.regexp_extract(trimmed_reply(reply), REPLY_PATTERN, REPLY_PARTS.index(name) + 1)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
