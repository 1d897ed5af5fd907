"""Word statistics over a table of text lines.

All operators take a DataFrame with one text line per row. Word counting is a
partial-then-final hash aggregation on the word, so frequent words are combined
inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.text import words


def tokenize(lines: DataFrame, column: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns of its line and ``word``."""
    return lines.select(*keep, F.explode(words(F.col(column))).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Word histogram (word, cnt) over all lines; repeated lines count every time."""
    return tokenize(lines, column, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by_path(lines: DataFrame, path: str = "path", column: str = "value") -> DataFrame:
    """Word histogram per source file: (path, word, cnt)."""
    return (
        tokenize(lines, column, keep=(path,))
        .groupBy(path, "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Grouped sum of ``value`` by ``key`` as (key, name)."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def tokens_per_key(lines: DataFrame, key: str = "path", column: str = "value") -> DataFrame:
    """Number of word occurrences per key value; keys whose lines hold no word get 0."""
    counted = lines.select(key, F.size(words(F.col(column))).cast("bigint").alias("n"))
    return sum_by_key(counted, key, "n")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Words whose rank is at most k, where rank = 1 + number of words with a larger count.

    The k-th largest count is found with a bounded top-k (no global sort); every word
    at or above it has rank <= k. Ranks are then computed over the at most k distinct
    counts, so no step holds more than the reported words in one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kth = counts.select("cnt").orderBy(F.col("cnt").desc()).limit(k).agg(F.min("cnt").alias("kth"))
    kept = counts.join(F.broadcast(kth), F.col("cnt") >= F.col("kth")).drop("kth")
    levels = kept.groupBy("cnt").agg(F.count(F.lit(1)).alias("ties"))
    above = Window.orderBy(F.col("cnt").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "cnt", (F.coalesce(F.sum("ties").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return kept.join(F.broadcast(levels), "cnt").select("word", "cnt", "rank")


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each path that set it apart: ``(path, rank, word, cnt, score)``.

    ``counts`` holds ``(path, word, cnt)``. A word scores its count times ln(paths / paths
    that hold it), rounded to 6 decimals; words of every path are left out and ties go to the
    smaller word. Each task keeps only its own best ``k`` words of a path before the shuffle.
    """
    paths = counts.select("path").distinct().agg(F.count(F.lit(1)).alias("paths"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    telling = spread.join(F.broadcast(paths), F.col("held") < F.col("paths"))
    weights = telling.select("word", F.ln(F.col("paths") / F.col("held")).alias("weight"))
    scored = counts.join(weights, "word").withColumn("score", F.round(F.col("cnt") * F.col("weight"), 6))
    order = Window.partitionBy("path").orderBy(F.col("score").desc(), "word")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("path", "rank", "word", "cnt", "score")


def vocabulary_size(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: distinct words, word occurrences, lines, and lines without a word."""
    exploded = lines.select(F.posexplode_outer(words(F.col(column))).alias("pos", "word"))
    return exploded.agg(
        F.count_distinct("word").alias("words"),
        F.count("word").alias("tokens"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("lines"),
        F.count(F.when(F.col("pos").isNull(), 1)).alias("empty_lines"),
    )


def approx_distinct_words(lines: DataFrame, column: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct words, and the exact token count."""
    tokens = tokenize(lines, column, keep=())
    return tokens.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
)


def _frequent_items(counters: int):
    """Per-task Misra-Gries summary with at most ``counters`` entries.

    Each Arrow batch is counted with pandas and merged into the summary; when the
    summary exceeds ``counters`` entries, the (counters+1)-th largest count is
    subtracted from all and non-positive entries are dropped. Every count is then an
    underestimate by at most (tokens seen) / (counters + 1). The task's token total
    is emitted as a row with a null word.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            if batch.empty:
                continue
            total += len(batch)
            summary = summary.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        yield pd.concat(
            [out, pd.DataFrame({"word": [None], "cnt": [total]})], ignore_index=True
        )

    return summarize


def approx_top_words(
    lines: DataFrame, column: str = "value", share: float = 0.001, counters: int = 20000
) -> DataFrame:
    """Words whose count is at least ``share`` of all tokens, found in bounded memory.

    Each task keeps a Misra-Gries summary of ``counters`` entries; the summaries are
    added up per word. With N tokens every merged count lies within N/(counters+1)
    below the exact count, so reporting counts of at least share*N - N/(counters+1)
    finds every word above the share and no word below share - 1/(counters+1).
    """
    tokens = tokenize(lines, column, keep=())
    merged = (
        tokens.mapInPandas(_frequent_items(counters), _SUMMARY_SCHEMA)
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    total = merged.where(F.col("word").isNull()).select(F.col("cnt").alias("total"))
    slack = 1.0 / (counters + 1)
    return (
        merged.where(F.col("word").isNotNull())
        .join(F.broadcast(total), F.col("cnt") >= (F.lit(share) - F.lit(slack)) * F.col("total"))
        .select("word", F.col("cnt").cast("bigint").alias("cnt"))
    )


def format_tuples(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Printable form of result tuples: '(a,b,...)' with no spaces, one per row."""
    cols = list(columns or df.columns)
    body = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    return df.select(F.concat(F.lit("("), body, F.lit(")")).alias("line"))


def common_phrases(lines: DataFrame, k: int = 100, least: int = 5, column: str = "value") -> DataFrame:
    """``(rank, word_a, word_b, cnt, score)``: the ``k`` word pairs that stand side by side more often than chance.

    The score is the log-likelihood ratio of the pair's four counts against independence. Pairs
    seen fewer than ``least`` times, or no more often than by chance, do not count. Equal
    scores go by the words.
    """
    def pairs(held: Column) -> Column:
        following = F.slice(held, F.lit(2), F.greatest(F.size(held) - 1, F.lit(0)))
        both = F.zip_with(held, following, lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")))
        return F.filter(both, lambda p: p["word_b"].isNotNull())

    counted = lines.select(words(F.col(column)).alias("words")).select(F.inline(pairs(F.col("words"))))
    counted = counted.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("cnt"))
    first = counted.groupBy("word_a").agg(F.sum("cnt").alias("a"))
    second = counted.groupBy("word_b").agg(F.sum("cnt").alias("b"))
    total = counted.agg(F.sum("cnt").alias("n"))
    # Rare pairs go before the joins; the total is a single row.
    known = counted.where(F.col("cnt") >= least).join(first, "word_a").join(second, "word_b").crossJoin(F.broadcast(total))
    n, a, b, cnt = (F.col(c).cast("double") for c in ("n", "a", "b", "cnt"))

    def cell(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    score = 2 * (cell(cnt, a * b / n) + cell(a - cnt, a * (n - b) / n) + cell(b - cnt, (n - a) * b / n) + cell(n - a - b + cnt, (n - a) * (n - b) / n))
    found = known.where(cnt > a * b / n).select("word_a", "word_b", "cnt", F.round(score, 3).alias("score"))
    order = [F.col("score").desc(), "word_a", "word_b"]
    best = found.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word_a", "word_b", "cnt", "score")
