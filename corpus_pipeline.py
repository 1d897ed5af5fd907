"""Prepares the ``documents`` table for training: cleans, deduplicates, mixes and encodes it.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the stage
before it kept. All but the last return the columns of ``documents``:

1. toxic documents go;
2. of each group of near duplicates, the document with the smallest id stays;
3. secrets in texts give way to a mask, which leaves every document in place;
4. documents are repeated or sampled so that the sources reach their target weights;
5. texts are encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import bpe, mixing, secrets, simhash, toxicity
from cirrus.llm.common import read_table
from cirrus.session import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels in ``tables_dir``, does not reject."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model)["score"] < toxicity.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and ``n_chars`` counted anew where one was."""
    ratios = secrets.train(secrets.labelled_samples(docs))
    found = docs.select(F.struct("*").alias("row"), secrets.find_secrets(F.col("text"), ratios).alias("spans"))
    masked = found.withColumn("clean", secrets.redact(F.col("row.text"), F.col("spans")))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        counted = F.when(F.size("spans") > 0, F.length("clean")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = counted.cast(docs.schema["n_chars"].dataType)
    return masked.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, each as often as it takes it."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document, with its id and source."""
    ranks = bpe.read_ranks(bpe.ranks_path())
    tokens = bpe.encode(F.col("text"), ranks)
    encoded = docs.select("doc_id", "source", tokens.alias("tokens"))
    return encoded.select("doc_id", "source", F.col("tokens.ids").alias("ids"), F.size("tokens.ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next stage."""
    folder = workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
