"""Nearest neighbours by cosine against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from cirrus.llm import vantage_points


def _found(spark, vectors, relax, k=4):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<float>").withColumn("ids", F.lit(1))
    rows = vantage_points.nearest(table, table.where("vec_id % 20 = 0"), k=k, relax=relax).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def _nearest(vectors, query, k=4):
    rows = {i: np.array([*v, *[0.0] * (8 - len(v))], np.float32).astype(float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    own = rows.pop(query)
    scores = {i: float(v @ own / np.sqrt(v @ v) / np.sqrt(own @ own)) for i, v in rows.items()}
    return sorted(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))[:k]


def test_exact_search_matches_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vantage_points, "SHARD_ROWS", 300)
    monkeypatch.setattr(vantage_points, "QUERY_ROWS", 20)
    monkeypatch.setattr(vantage_points, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(700, 8))] + [[0.5] * 8] * 200 + [[1.0, 2.0], [2.0, 4.0], [2.0**-100, 2.0**-99]]
    vectors += [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    found = _found(spark, vectors, relax=1)
    assert sorted(found) == list(range(0, 901, 20))
    for query, rows in found.items():
        expected = _nearest(vectors, query)
        assert [i for i, _ in rows] == [i for i, _ in expected]
        assert np.allclose([s for _, s in rows], [s for _, s in expected], atol=1e-12)


def test_relaxed_search_finds_most(spark, monkeypatch):
    monkeypatch.setattr(vantage_points, "LEAF_ROWS", 32)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.6).tolist() for i in range(1500)]
    found = _found(spark, vectors, relax=vantage_points.RELAX)
    hits = [len({i for i, _ in rows} & {i for i, _ in _nearest(vectors, q)}) / 4 for q, rows in found.items()]
    assert np.mean(hits) >= 0.9


def test_few_or_no_vectors(spark):
    assert _found(spark, [[1.0], [3.0], None], relax=1) == {0: [(1, 1.0)]}
    assert _found(spark, [[1.0]], relax=1) == {} and _found(spark, [None], relax=1) == {}
