"""Document fingerprints by Order MinHash, which follow the edit distance of texts.

A text is the set of its k-mers (runs of ``KMER`` characters), each numbered by how often
it has occurred before. Every sketch takes the few k-mers that are smallest under its own
hash function and hashes them in the order in which the text holds them. Two texts agree in
a sketch when they share these k-mers in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

KMER = 5
SKETCHES = 64
#: Numbers hashed at once, which bounds the memory that a long text takes.
BLOCK = 1 << 20
_RANDOM = np.random.default_rng(7)
_SHIFTS = _RANDOM.integers(0, 1 << 32, SKETCHES, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, SKETCHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * _MIX[1]
    return numbers ^ (numbers >> np.uint64(29))


def _numbered_kmers(text: str) -> np.ndarray:
    """A 32-bit hash of every k-mer with its occurrence number, in text order."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    places = max(len(points) - KMER + 1, 1)
    kmers = np.zeros(places, np.uint64)
    for i in range(min(KMER, len(points))):
        kmers = _mixed(kmers * _MIX[0] + points[i : i + places] + np.uint64(1))
    order = np.argsort(kmers, kind="stable")
    at = np.arange(places)
    first = np.ones(places, bool)
    first[1:] = kmers[order[1:]] != kmers[order[:-1]]
    occurrence = np.empty(places, np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return (_mixed(kmers + (occurrence + np.uint64(1)) * _MIX[0]) >> np.uint64(32)).astype(np.uint32)


def signature(text: str | None) -> bytes:
    """Sketches of one text, two bytes each; all zero for a null or empty text."""
    if not text:
        return bytes(2 * SKETCHES)
    kmers = _numbered_kmers(text)
    step, rows = max(1, BLOCK // len(kmers)), np.arange(SKETCHES)
    pair = np.empty((2, SKETCHES), np.int64)
    for i in range(0, SKETCHES, step):
        hashed = (kmers ^ _SHIFTS[i : i + step, None]) * _FACTORS[i : i + step, None]
        block = rows[: len(hashed)]
        pair[0, i : i + step] = least = hashed.argmin(axis=1)
        hashed[block, least] = np.iinfo(np.uint32).max
        pair[1, i : i + step] = hashed.argmin(axis=1)
    pair.sort(axis=0)
    both = kmers[pair].astype(np.uint64)
    return (_mixed(both[0] << np.uint64(32) | both[1]) >> np.uint64(48)).astype("<u2").tobytes()


@F.pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Order MinHash signature of a text column."""
    return pd.Series([signature(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of sketches in which two signatures agree, from 0 to 1."""
    a, b = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, SKETCHES) for s in (left, right))
    return pd.Series((a == b).mean(axis=1))


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of documents, and how like each is to its edited version and to the next document.

    Reads ``doc_id``, ``text``, ``edited``, ``block`` and ``is_copy``. A block is a run of
    consecutive documents; its last row, marked as a copy, repeats the document after it, so
    that blocks are compared apart. Copies give no row of their own. Returns ``(doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``, the
    fingerprints as hex digits. Null texts count as empty.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    printed = documents.select(
        "doc_id",
        "block",
        "is_copy",
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(edited, 256)).alias("edited_digest"),
        fingerprint("text").alias("own"),
        fingerprint("edited").alias("changed"),
    )
    following = F.lead("own").over(Window.partitionBy("block").orderBy("is_copy", "doc_id"))
    return printed.withColumn("following", following).where(~F.col("is_copy")).select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_digest")).alias("edited_sha256"),
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("changed")).alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
