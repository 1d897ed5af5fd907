"""Top-k search against a full comparison, with copies, ties, short and unusable vectors."""

import numpy as np

from cirrus.llm import nearest_vectors


def test_matches_full_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(400, 6)).round(1)] + [[0.5] * 6] * 200 + [[1.0, 2.0], []]
    unusable = [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame(list(enumerate(vectors + unusable)), "vec_id long, embedding array<double>")
    whole = nearest_vectors.usable(table, "embedding", 16)
    rows = nearest_vectors.top_k(whole, whole.where("vec_id % 20 = 0"), k=4, pivots=5).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    dense = np.array([np.floor(16 * np.array(v + [0.0] * (6 - len(v)))) for v in vectors]).astype(int)
    for q in range(0, len(vectors), 20):
        scores = dense @ dense[q]
        best = [i for i in np.lexsort((np.arange(len(dense)), -scores)) if i != q][:4]
        assert found[q] == [(i, scores[i]) for i in best]
    assert nearest_vectors.top_k(whole.limit(0), whole.limit(0)).count() == 0


def test_groups_are_split_and_far_ones_left_out(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 30)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 7)
    compared, compare = [], nearest_vectors._compare

    def counted(asked, *rest):
        compared.append(asked.count())
        return compare(asked, *rest)

    monkeypatch.setattr(nearest_vectors, "_compare", counted)
    rng = np.random.default_rng(2)
    # Four distant crowds, so that a query can tell from the summaries that three of them do not matter.
    dense = (np.repeat(np.eye(4) * 1000, 100, axis=0) + rng.integers(0, 40, (400, 4))).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(dense)], "vec_id long, vector array<long>")
    rows = nearest_vectors.top_k(table, table.where("vec_id % 4 = 0"), k=3, pivots=12).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows}
    for q in range(0, 400, 4):
        scores = dense @ dense[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:3]
        assert [found[q, rank] for rank in (1, 2, 3)] == [(i, scores[i]) for i in best]
    assert compared[0] == 100 and compared[1] < 100 * 11 / 2
