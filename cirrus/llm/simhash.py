"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are compared through an inverted index over the bytes at their
eight positions. Two fingerprints that differ in at most three bits agree in at least
five positional bytes, and every five of the eight positions contain one of 14 fixed
groups of four. The index therefore posts each fingerprint under those 14 groups, tallies
the agreeing bytes of every pair that meets, keeps pairs that reach the guaranteed
minimum, and verifies the bit distance.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import durable
from cirrus.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
POSITIONS = 8
#: Groups of four byte positions; any five positions contain at least one of them.
GROUPS = [g for g in combinations(range(POSITIONS), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    hashes = np.frombuffer(b"".join([digest(s, seed) for s in shingles]), np.uint8)
    ones = np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    bits = ones * 2 > len(hashes) // 8
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", simhash("text").alias("fingerprint"))


def _mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _shared_bytes(difference: Column) -> Column:
    same = [F.when(difference.bitwiseAND(F.lit(_mask((p,)))) == 0, 1).otherwise(0) for p in range(POSITIONS)]
    return reduce(lambda x, y: x + y, same)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of ``node`` values whose distinct ``fingerprint`` values are near.

    Each pair is returned once: by the first group of positions on which it agrees.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte-position index finds distances of 0 to 3 bits")
    groups = F.array(
        *[
            F.struct(F.lit(i).alias("group"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("bytes"))
            for i, g in enumerate(GROUPS)
        ]
    )
    postings = prints.select("node", "fingerprint", F.inline(groups))
    a, b = postings.alias("a"), postings.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first_group = F.coalesce(*[F.when(difference.bitwiseAND(F.lit(_mask(g))) == 0, i) for i, g in enumerate(GROUPS)])
    return a.join(
        b,
        (F.col("a.group") == F.col("b.group"))
        & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (_shared_bytes(difference) >= POSITIONS - max_bits)
        & (F.bit_count(difference) <= max_bits)
        & (first_group == F.col("a.group")),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Reads ``doc_id`` and ``text`` and returns ``(doc_id, fingerprint, component_id)``,
    one row per input row: the fingerprint as 16 hex digits and the smallest ``doc_id``
    that links reach, the document's own included. Documents link when their fingerprints
    differ in at most ``max_bits`` bits, so texts without words form one group, together
    with any text whose fingerprint is that near to zero. A null text counts as empty. A
    null ``doc_id`` never names a group; a group of nothing else has a null id.

    Equal fingerprints are merged before any comparison, so copies cost one row each
    however many there are.
    """
    prints = durable(fingerprints(documents, shingle_words))
    distinct = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_pairs(distinct.where("node IS NOT NULL"), max_bits))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest ``doc_id`` stays, and of different texts with this id the one
    with the smallest digest. Groups link texts as in :func:`near_duplicates`, but are told
    apart by their fingerprints, so null and repeated ids neither join groups nor lose one.
    """
    # Neither an id nor the mark of a null id holds a space, so each pair of id and text has its own key.
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(" "), F.coalesce("text", F.lit("")))
    keyed = documents.select(F.struct("*").alias("row"), F.md5(named).alias("key"))
    texts = keyed.select(F.struct("row.doc_id", "key").alias("doc_id"), "row.text")
    order = F.struct(F.col("doc_id.doc_id").isNull(), "doc_id.doc_id", "doc_id.key")
    distinct = durable(fingerprints(texts, shingle_words).groupBy("fingerprint").agg(F.min(order).alias("first")))
    groups = connected_components(near_pairs(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    kept = (
        distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("group"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.key").alias("key"))
    )
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
