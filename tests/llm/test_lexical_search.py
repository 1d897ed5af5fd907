"""Ranked search against scores added up term by term; all texts are made up."""

import math
import random
import re
from collections import Counter

from cirrus.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(documents, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in documents if _terms(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in set(_terms(text))}
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return rows


def test_terms_are_cut_at_ascii_marks():
    for text in ["Ab-c_d É9ß\x7fx\x00`{~", "", None, "١٢ a　b", "".join(map(chr, range(300)))]:
        assert [t.decode() for t in lexical_search.terms(text)] == _terms(text)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "DOCUMENTS_AT_ONCE", 50)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(2000)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(400)]
    documents += [(400 + i, documents[3][1]) for i in range(30)] + [(None, "w1 w2"), (500, None), (501, " .,"), (502, "w1 " * 50_000), (3, "w5 w5")]
    items = [(i, " ".join(rng.choices(words, k=25))) for i in range(18)] + [(20, None), (21, "unseen"), (22, "W1 é"), (23, documents[3][1])]
    table = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, length int")
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    found = lexical_search.rank_documents(table, asked, k=9).collect()
    assert sorted(tuple(r) for r in found) == sorted(_ranked(documents, items, 9))
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0


def test_shared_sums_keep_every_item():
    rng = random.Random(7)
    items = [rng.sample(range(40), rng.randint(1, 30)) for _ in range(50)] + [[1, 2, 3]] * 3
    sums, parts = lexical_search.share(items, 40)

    def leaves(node):
        return [node] if node < 40 else [t for part in sums[node - 40] for t in leaves(part)]

    assert [sorted(t for part in own for t in leaves(part)) for own in parts] == [sorted(item) for item in items]
    assert len(sums) + sum(len(own) - 1 for own in parts) < sum(len(item) - 1 for item in items)
