"""The manifest against a tree built node by node, and copies that were changed for the test."""

import hashlib

from pyspark.sql import functions as F

from cirrus.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, path int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _check(spark, rows):
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    changed = documents.withColumn("received", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    found = merkle.check_copies(changed, "received").collect()
    leaves = {}
    for row in rows:
        leaves.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, _leaf(*row)))
    subroots = {s: _root([x[-1] for x in sorted(own)]) for s, own in leaves.items()}
    root = _root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted(r.leaf for r in found) == sorted(x[-1] for own in leaves.values() for x in own)
    assert {r.subroot for r in found} == set(subroots.values()) and {r.root for r in found} == {root}
    assert all(r.verified == (r.folded_root == root) for r in found)
    return {r.doc_id: r.verified for r in found}


def test_trees_of_every_shape(spark, monkeypatch):
    # Small blocks, so that trees of a few hundred leaves take several passes.
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    sizes = {None: 1, "": 2, "a": 3, "b": 9, "c": 10, "é": 27, "z": 28, "😀": 250}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i, None if i % 11 == 1 else f"téxt {i}\n", "en" if i % 2 else None, s, i) for i, s in enumerate(sources)]
    verified = _check(spark, rows)
    assert all(ok == (i % 5 != 0 or i % 11 == 1) for i, ok in verified.items())


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", None, "s", 1), (1, "a", None, "s", 1), (1, "b", None, "s", 1), (None, "", "en", "s", None), (2, "x" * 100_000, None, None, 0)]
    assert all(_check(spark, rows).values())
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
