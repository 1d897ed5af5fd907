"""Token counts of texts, kept in a cache by digests of text and tokenizer.

Counting starts with a look into the cache. Only texts that it lacks are encoded, each
distinct text once, and their counts are appended, so a corpus that grows or repeats is
never encoded twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
CACHE_SCHEMA = "content binary, n_tokens long"
#: Parts of texts whose counts a worker remembers; it starts anew beyond that, which changes no result.
CACHED_PARTS = 250_000
BLANK = "▁"
#: A blank after anything but a blank. No piece of the vocabulary reaches across it.
PART_END = re.compile(rf"(?<=[^ {BLANK}]) ")


def read_model(folder: str | None = None) -> bytes:
    """The default model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Counter(dict):
    """Token counts of parts of texts, worked out when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.parts_are_separate = not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces)

    def __missing__(self, part: str) -> int:
        if len(self) >= CACHED_PARTS:
            self.clear()
        count = self[part] = len(self.processor.encode(part))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin or end tokens.

        Every part is encoded as a text of its own: the blank that the tokenizer puts
        before a text stands for the one at which the part was cut off.
        """
        if not self.parts_are_separate:
            return len(self.processor.encode(text))
        parts = PART_END.split(text)
        last_blank = len(parts) > 1 and parts[-1] == ""
        return sum([self[part] for part in parts]) + last_blank


@lru_cache(maxsize=1)
def _worker_counter(model: bytes) -> Counter:
    """One counter for a worker process, so that its counts outlive a task."""
    return Counter(model)


def _content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Counts stored at ``path``, one row per text; none if nothing was stored yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, model: bytes, cache: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every document, through the cache folder ``cache``.

    Reads ``doc_id`` and ``text``; a null text counts as empty. ``n_bytes`` is the UTF-8
    length. The cache keeps counts of each tokenizer apart by the digest of ``model``. Two
    runs at once may both store a text; its counts agree, and readers see one.
    """
    spark = documents.sparkSession
    path = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", _content_digest(F.col("text"))
    )

    def counted(batches):
        counter = _worker_counter(model)
        for batch in batches:
            yield pd.DataFrame({"content": batch["content"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    distinct = texts.groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(_read_cache(spark, path), "content", "left_anti")
    misses.mapInPandas(counted, CACHE_SCHEMA).write.mode("append").parquet(path)
    sizes = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(_read_cache(spark, path), "content").select("doc_id", "n_bytes", "n_tokens")
