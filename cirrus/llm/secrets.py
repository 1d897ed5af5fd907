"""Secrets in texts: fixed forms, and random strings told from ordinary identifiers.

Fixed forms (assignments to password-like names, access keys, long hexadecimal digests)
are found by pattern. Other random strings are found by two first-order Markov models over
characters, one of random strings and one of ordinary identifiers: a token whose
transitions are likelier under the first is a secret. Everything is a Spark SQL
expression; only the two models, a table of 128 x 128 numbers, pass through the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import let

#: The two letters looked at first pass over most places, at which five names would otherwise be compared.
ASSIGN = r"""(?=[PSTApsta][AEOPaeop])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and the group that must have a least length, in the order of report.
FORMS = [
    ("assign", ASSIGN, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 16),
    ("hex", "[0-9a-f]{32,}", 32),
]
RANDOM = "random"
#: Tokens that the models judge: long enough to hold a key, with a letter, not part of a longer word.
CANDIDATE = r"(?<![\p{L}\p{N}+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}(?![\p{L}\p{N}+/_=-])"
#: Tokens that the model of ordinary identifiers learns from, outside the fixed forms.
IDENTIFIER = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{8,}(?![\p{L}\p{N}+/_=-])"
#: Mean log-likelihood ratio per transition from which a token counts as random.
MIN_RATIO = 1.0
MASK = "[SECRET]"
CODES = 128
#: Observations that a transition's own count is weighed against.
BACK_OFF = 20
#: Even observations of every character that the model of random strings starts from.
EVEN_RANDOM = 50
#: Spans sort by their start, then by the order in which their forms are reported.
SPANS = "array<struct<start:int,form:int,end:int,kind:string,value:string>>"


def _located(text: Column, pattern: str, form: int, kind: str, group: int = 0) -> Column:
    """Matches of a pattern with code-point offsets, as an array of spans.

    The pieces between matches and the matches themselves add up to the text, which
    gives every match its place.
    """
    parts = [F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")]
    if group:
        parts.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin, F.lit(form), end, F.lit(kind), part["value" if group else "match"])
        return F.struct(
            end.alias("at"),
            F.when(part["match"].isNull(), state["spans"])
            .otherwise(F.concat(state["spans"], F.array(span).cast(SPANS)))
            .alias("spans"),
        )

    spans = F.aggregate(F.arrays_zip(*parts), start, step)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda s: F.length(s["value"]) >= least)


def fixed_form_spans(text: Column) -> Column:
    """Spans of the fixed forms in a text, by start and then in the order of ``FORMS``."""
    text = F.coalesce(text, F.lit(""))
    spans = []
    for form, (kind, pattern, least) in enumerate(FORMS):
        located = _located(text, pattern, form, kind, 1 if kind == "assign" else 0)
        spans.append(_long_enough(located, least))
    return F.array_sort(F.concat(*spans))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """``(value, is_random)`` strings from all documents.

    Values of the fixed forms are random; words outside them are ordinary. Forms are cut
    out only of the texts that hold one.
    """
    text = F.coalesce("text", F.lit(""))
    has_form = reduce(or_, [text.rlike(pattern) for _, pattern, _ in FORMS])
    rest = reduce(lambda t, form: F.regexp_replace(t, form[1], " "), FORMS, text)

    def labelled(values: Column, is_random: bool) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(is_random).alias("is_random")))

    def ordinary(text: Column) -> Column:
        return labelled(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)), False)

    both = F.concat(labelled(fixed_form_spans(text)["value"], True), ordinary(rest))
    return documents.select(F.inline(F.when(has_form, both).otherwise(ordinary(text))))


def _transitions(value: Column) -> Column:
    """Every two neighbouring characters of a string, found in one pass over it.

    A substring would count from the start of the string each time.
    """
    return F.regexp_extract_all(value, F.lit("(?=(..))"), F.lit(1))


def _number(pair: Column) -> Column:
    """Place of a transition between ASCII characters in a table of ratios."""
    return F.ascii(pair) * CODES + F.ascii(F.substr(pair, F.lit(2), F.lit(1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character transitions, from ``(value, is_random)`` rows of ASCII strings.

    The ratio of characters with codes ``a`` and ``b`` is at ``a * 128 + b``. Transitions
    that a model has hardly seen follow the frequency of the second character alone, which
    for random strings leans to an even spread. Empty samples are thus defined, too. A
    transition counts once per string, so one long run of a character has little weight.
    """
    pairs = samples.select("is_random", F.explode(F.array_distinct(_transitions(F.col("value")))).alias("pair"))
    counts = pairs.groupBy("is_random", "pair").count().withColumn("pair", _number(F.col("pair")))
    seen = {is_random: np.zeros((CODES, CODES)) for is_random in (True, False)}
    for row in counts.collect():
        seen[row["is_random"]][divmod(row["pair"], CODES)] = row["count"]

    def log_shares(is_random: bool) -> np.ndarray:
        alone = seen[is_random].sum(axis=0) + (EVEN_RANDOM if is_random else 1)
        alone /= alone.sum()
        return np.log((seen[is_random] + BACK_OFF * alone) / (seen[is_random].sum(axis=1, keepdims=True) + BACK_OFF))

    return (log_shares(True) - log_shares(False)).ravel().tolist()


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the transitions of an ASCII string of two or more characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_transitions(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, _number(pair)))
    return total / (F.length(value) - 1)


def _random_spans(text: Column, ratios: list[float], min_ratio: float) -> Column:
    """Spans of the random strings in a text, whose places are worked out only if it holds one."""
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))

    def placed(is_random: Column) -> Column:
        spans = F.filter(_located(text, CANDIDATE, len(FORMS), RANDOM), lambda _, i: F.get(is_random, i))
        return F.when(F.exists(is_random, lambda found: found), spans).otherwise(F.array().cast(SPANS))

    return let(F.transform(candidates, lambda value: mean_ratio(value, ratios) >= min_ratio), placed)


def find_secrets(text: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """Spans of all secrets in a whole text, by start: the fixed forms, and random strings outside them.

    Offsets are code points, the end exclusive. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    random = _random_spans(text, ratios, min_ratio)

    def joined(fixed: Column) -> Column:
        added = F.filter(random, lambda s: ~F.exists(fixed, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
        return F.array_sort(F.concat(fixed, added))

    return let(fixed_form_spans(text), joined)


def redact(text: Column, spans: Column, mask: str = MASK) -> Column:
    """A text with its spans, ordered by start, replaced by a mask; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["end"] <= state["at"], state).otherwise(
            F.struct(
                span["end"].alias("at"),
                F.when(span["start"] < state["at"], state["kept"])
                .otherwise(F.concat(state["kept"], gap, F.lit(mask)))
                .alias("kept"),
            )
        )

    rest = let(
        F.aggregate(spans, start, step), lambda cut: F.concat(cut["kept"], F.substr(text, cut["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) == 0, text).otherwise(rest)


def scan_documents(documents: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """``(doc_id, secrets)`` for every document: all spans found in its whole text.

    Without ``ratios``, the models are trained on the documents themselves.
    """
    ratios = train(labelled_samples(documents)) if ratios is None else ratios
    return documents.select("doc_id", find_secrets(F.col("text"), ratios).alias("secrets"))
