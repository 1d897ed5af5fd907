"""Laws that tie jobs together, checked on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cirrus.plans import clustering, text, towers


def test_word_laws(spark, small_dir):
    tokens = text.tokenize(spark, small_dir).count()
    counts = text.word_count(spark, small_dir)
    assert counts.agg(F.sum("cnt")).first()[0] == tokens
    assert text.sum_by_key(spark, small_dir).agg(F.sum("total")).first()[0] == tokens
    by_path = text.word_count_by_path(spark, small_dir).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert by_path.exceptAll(counts.select("word", "cnt")).count() == 0
    assert counts.select("word", "cnt").exceptAll(by_path).count() == 0
    vocab = text.vocabulary_size(spark, small_dir).first()
    assert vocab.tokens == tokens and vocab.words == counts.count()


def test_cluster_laws(spark, small_dir):
    points = towers.select_points(spark, small_dir).count()
    sizes = clustering.cluster_sizes(spark, small_dir)
    assert sizes.agg(F.sum("n")).first()[0] == points
    assert clustering.assign_nearest(spark, small_dir).count() == points
    sums = clustering.cluster_sums(spark, small_dir)
    assert sums.agg(F.sum("n")).first()[0] == points
