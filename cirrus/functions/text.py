"""Column expressions for cutting text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore, taken after
# lower-casing; every other character, accented and non-Latin letters included,
# separates words.
WORD_PATTERN = "[a-z0-9_]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for blank or junk-only text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_total(text: Column) -> Column:
    """Number of words in ``text`` (0 when it has none, null when it is null)."""
    return F.size(words(text)).cast("bigint")
