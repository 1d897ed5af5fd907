"""Jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each job applies one operator of this package to a whole table and reports its result as
counts and digests, so that results are small and can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import bpe, lexical_search, licenses, mixing, nearest_vectors, secrets, simhash, token_counts, toxicity, vantage_points
from cirrus.llm.common import read_table
from cirrus.session import workspace

TOKEN_LIMIT = 4096
QUERY_STEP = 100
VECTOR_SCALE = 1024
NEIGHBOUR_QUERY_STEP = 50
#: Relaxation of the search among embeddings, of 64 dimensions, that still finds over 95 % of the neighbours.
EMBEDDING_RELAX = 5.0


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document, repeats counted."""
    plan = mixing.plan_copies(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model of the labelled documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", toxicity.score(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= toxicity.TOXIC).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"),
    )


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, a digest of their places, and all spans."""
    found = secrets.scan_documents(read_table(spark, tables_dir, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in secrets.FORMS
    ]
    return found.select("doc_id", *counts, F.sha2(_written(fixed), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), bpe.read_ranks(bpe.ranks_path()))


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, from an empty cache in a new folder, and whether it exceeds ``TOKEN_LIMIT``."""
    cache = workspace(spark, "token_counts")
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), token_counts.read_model(), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 embeddings with the highest inner product for every embedding whose id ``QUERY_STEP`` divides."""
    vectors = nearest_vectors.usable(read_table(spark, tables_dir, "embeddings"), "embedding", VECTOR_SCALE)
    return nearest_vectors.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), k=10)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices that documents hold, with the share of each notice found."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"), licenses.notice_templates(spark))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings found nearest by cosine to every embedding whose id ``NEIGHBOUR_QUERY_STEP`` divides."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vantage_points.nearest(vectors, vectors.where(F.col("vec_id") % NEIGHBOUR_QUERY_STEP == 0), k=5, relax=EMBEDDING_RELAX)


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find where its text may come from."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)
