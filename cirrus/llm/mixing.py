"""Mixing sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import durable

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2.0
#: Hash seeds of which each source uses the one that brings it closest to its target.
SEEDS = 16
#: The table of sources, of about 100 bytes each, is sent to every task up to this many rows.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` from rows with ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and split ``share``
    times the total size by them. No target exceeds ``max_repeats`` times its source's
    size: the excess goes to the other sources by weight. A source reaches its ceiling
    once the level (target per unit of weight) passes its ceiling per weight, so ordering
    the sources by that ratio settles the level with running sums over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "ceiling", max_repeats * F.col("source_size")
    )
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("ceiling") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    free_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    free_size = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(filled), F.lit(0.0))
    levels = weighed.withColumn("level", free_size / free_weight)
    # The first source in order that stays below its ceiling sets the level; levels after it are lower.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(everything)
    target = F.least(F.col("ceiling"), F.coalesce(level * F.col("weight"), F.col("ceiling")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 to 1 that depends only on a document's key and a seed."""
    return F.pmod(F.xxhash64(seed, key), F.lit(1 << 40)) / float(1 << 40)


def _copies(key: Column, rate: Column, seed: Column) -> Column:
    """How often a document is taken: the whole part of the rate, and once more by a draw for the rest."""
    return (F.floor(rate) + F.when(_draw(key, seed) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _with_source(rows: DataFrame, source: Column, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, and without those of unknown sources.

    The rows stay in place while the table of sources is small enough to go to every task.
    """
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources, source.eqNullSafe(F.col("planned_source")))


def _plan_sources(sizes: DataFrame, **settings) -> DataFrame:
    """``(planned_source, source_size, target, rate, seed)`` from rows with ``doc_id``, ``source`` and ``size``."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = durable(source_targets(sizes, **settings).withColumnRenamed("source", "planned_source").withColumn("rate", rate))
    fraction = F.col("rate") - F.floor("rate")
    key = F.col("doc_id").cast("string")
    extra = [F.sum(F.when(_draw(key, F.lit(s)) < fraction, F.col("size")).otherwise(0)).alias(f"s{s}") for s in range(SEEDS)]
    columns = [F.first(c).alias(c) for c in ("source_size", "target", "rate")]
    drawn = _with_source(sizes, F.col("source"), targets).groupBy("planned_source").agg(*columns, *extra)
    wanted = fraction * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - wanted), F.lit(s).alias("seed")) for s in range(SEEDS)]))
    return durable(drawn.select("planned_source", "source_size", "target", "rate", best["seed"].alias("seed")))


def _sizes(documents: DataFrame) -> DataFrame:
    return durable(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def plan_copies(documents: DataFrame, **settings) -> DataFrame:
    """How often each document enters the mix.

    Reads ``doc_id``, ``text`` and ``source`` and returns, for each input row, ``(doc_id,
    source, size, source_size, target, copies)``. A source's rate is its target over its
    size. Every document is taken floor(rate) times, and once more where a draw hashed
    from its id falls below the rate's fraction. Of ``SEEDS`` hash seeds each source uses
    the one whose extra copies come closest to its target. Texts without words have size
    0; a source of nothing else has rate 0. Reruns give the same copies, and rows that
    repeat an id are drawn alike. ``settings`` are those of :func:`source_targets`.
    """
    sizes = _sizes(documents)
    planned = _with_source(sizes, F.col("source"), _plan_sources(sizes, **settings))
    copies = _copies(F.col("doc_id").cast("string"), F.col("rate"), F.col("seed"))
    return planned.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: ``documents`` with every row repeated as :func:`plan_copies` decides.

    All columns stay as they are. Rows that repeat an id are repeated alike. The copies
    follow from a row's id and its source's plan, so texts are repeated where they are read.
    """
    rows = documents.select(F.struct("*").alias("row"))
    planned = _with_source(rows, F.col("row.source"), _plan_sources(_sizes(documents), **settings))
    copies = _copies(F.col("row.doc_id").cast("string"), F.col("rate"), F.col("seed"))
    return planned.select("row", F.explode(F.array_repeat(F.lit(True), copies))).select("row.*")
