"""Ranked lexical search for many items at once, with the work that items share done once.

A document's score for an item is the sum of what the item's terms add to it. Items share
many terms, so runs of terms that stand together in several items are mined first. Each such
set becomes a node that adds two others up, and the nodes form a graph that the items share.
Per batch of documents every node is added up once, whatever the number of items above it.

Texts are read once: what is kept of a document are its length and the items' terms in it.
All else happens where these rows lie; only each task's best documents are shuffled.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import durable

#: Characters that part terms; all others, and all beyond ASCII, belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Items searched in one pass over the documents. Only their terms are sent to the tasks.
ITEMS_AT_ONCE = 1000
#: Documents whose scores are added up at a time.
DOCUMENTS_AT_ONCE = 512
FOUND = "item_id long, doc_id long, score long"
_FOLDED = bytes(
    32 if re.match(SEPARATORS, chr(c)) and c < 128 else ord(chr(c).lower()) if c < 128 else c for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


def share(items: list[list[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Sums that several items share, and what each item adds up.

    Terms are numbers below ``terms``; sum ``i`` has the number ``terms + i`` and adds up two
    lower numbers. Terms of many items come first in each, so that common sets stand together.
    """
    often = Counter(itertools.chain.from_iterable(items))
    items = [sorted(item, key=lambda t: (-often[t], t)) for item in items]
    sums: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for item in items for pair in zip(item, item[1:]))
        shared = {pair for pair, n in pairs.items() if n > 1}
        if not shared:
            return sums, items
        numbers: dict[tuple[int, int], int] = {}
        for item in items:
            i = 0
            while i < len(item) - 1:
                pair = (item[i], item[i + 1])
                after = (item[i + 1], item[i + 2]) if i + 2 < len(item) else pair
                # Of two pairs that overlap, the one that more items share is joined.
                if pair in shared and pairs[pair] >= pairs[after]:
                    if pair not in numbers:
                        numbers[pair] = terms + len(sums)
                        sums.append(pair)
                    item[i : i + 2] = [numbers[pair]]
                i += 1


def _index(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, counts)`` of every document with a term: its length in terms, and which known ones it holds."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch["text"]:
                counted = Counter(terms(text))
                own = sorted((known[t], n) for t, n in counted.items() if t in known)
                lengths.append(counted.total())
                held.append([t for t, _ in own])
                counts.append([n for _, n in own])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": lengths, "terms": held, "counts": counts})

    return documents.select("doc_id", "text").mapInPandas(count, "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0")


def _contributions(batch: pd.DataFrame, weights: np.ndarray, rows: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, place of the document in the batch, and score of every known term in a batch, ordered by term."""
    held = batch["terms"].map(len).to_numpy()
    term, tf = (np.concatenate(batch[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
    place = np.repeat(np.arange(len(batch)), held)
    relative = 50 + 50 * batch["length"].to_numpy(np.int64) * rows // length
    score = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * relative[place]))
    order = np.argsort(term, kind="stable")
    return term[order], place[order], score[order]


class _Best:
    """The ``k`` documents with the highest scores seen so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.k else 1
        good = np.flatnonzero(scores >= max(least, 1))
        if len(good):
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def _search(index: DataFrame, items: list[int], texts: list[list[int]], weights: np.ndarray, rows: int, length: int, k: int) -> DataFrame:
    """Each task's best documents for every item."""
    sums, parts = share(texts, len(weights))
    uses = Counter(itertools.chain(*sums, *parts))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [_Best(k) for _ in items]
        for whole in batches:
            for i in range(0, len(whole), DOCUMENTS_AT_ONCE):
                batch = whole.iloc[i : i + DOCUMENTS_AT_ONCE]
                term, place, score = _contributions(batch, weights, rows, length)
                starts = np.searchsorted(term, np.arange(len(weights) + 1))
                added: dict[int, np.ndarray] = {}
                left = dict(uses)

                def take(node: int) -> np.ndarray:
                    """What a node adds to each document; a sum is dropped after its last use."""
                    left[node] -= 1
                    if node >= len(weights):
                        return added[node] if left[node] else added.pop(node)
                    own = np.zeros(len(batch), np.int64)
                    span = slice(starts[node], starts[node + 1])
                    own[place[span]] = score[span]
                    return own

                for number, (a, b) in enumerate(sums, len(weights)):
                    added[number] = take(a) + take(b)
                ids = batch["doc_id"].to_numpy(np.int64)
                for held, part in zip(found, parts):
                    held.add(ids, reduce(np.add, map(take, part)))
        for item, held in zip(items, found):
            yield pd.DataFrame({"item_id": item, "doc_id": held.ids, "score": held.scores})

    return index.where("doc_id IS NOT NULL").mapInPandas(best, FOUND)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each item.

    ``documents`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``. Rare
    terms weigh more, and a term counts less the more often it is repeated and the longer the
    document is against the mean. Scores are whole numbers, and only those above 0 count;
    equal ones go by ascending ``doc_id``. Items that share an id are searched as one with the
    terms of all. Items without an id or a term give no row. Documents without an id count in
    the statistics but are not returned; each of several equal rows is a document of its own.
    """
    spark = documents.sparkSession
    ordered = items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.collect_set("text").alias("texts")).orderBy("item_id")
    found = []
    for block in itertools.batched(ordered.toLocalIterator(), ITEMS_AT_ONCE):
        held = {row["item_id"]: sorted({t for text in row["texts"] for t in terms(text)}) for row in block}
        known = {t: i for i, t in enumerate(dict.fromkeys(itertools.chain(*held.values())))}
        if not known:
            continue
        index = durable(_index(documents, known))
        rows, length = index.agg(F.count("*"), F.sum("length")).first()
        if not rows:
            continue
        holding = np.zeros(len(known))
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = np.floor(1000 * np.log((2 * rows + 2) / (2 * holding + 1))).astype(np.int64)
        asked = {item: [known[t] for t in own] for item, own in held.items() if own}
        found.append(_search(index, list(asked), list(asked.values()), weights, rows, length, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
