"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels, so the labels of single words are learnt first: a word
or word beginning that toxic documents hold far more often than clean ones marks its words
as toxic there. The random field is fitted to these tagged words. Its forward-backward
marginals tag the words of any text, and their sum and maximum give the document's score.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import sample_by_hash

WORD = re.compile(r"\w+")
#: Lengths of word beginnings that are features beside the word itself.
PREFIXES = (3, 4, 5, 6)
FEATURES = 1 << 18
#: Chains are runs of up to so many words of one text.
CHAIN = 64
#: Score from which a document counts as toxic.
TOXIC = 0.5
#: Labelled documents that the model is fitted on at most, toxic and clean together.
SAMPLE_DOCUMENTS = 3000
#: Characters of text that the fitting sample holds at most.
SAMPLE_CHARACTERS = 30_000_000
FIT_CHAINS = 3000
ROUNDS = 40
CACHED_WORDS = 250_000
TEXTS_AT_ONCE = 256


def _words(text: str) -> list[str]:
    """Lower-case words of a text, in order; each is lowered alone, so places in the text stay right."""
    return [w.lower() for w in WORD.findall(text)]


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    code = word.encode("utf-8", "replace")
    return [zlib.crc32(code) % FEATURES, *(zlib.crc32(word[:n].encode("utf-8", "replace"), n) % FEATURES for n in PREFIXES)]


def _chains(lengths: list[int]) -> tuple[np.ndarray, int]:
    """Place of every word of consecutive texts in a padded table of chains, and the number of chains."""
    lengths = np.asarray(lengths, np.int64)
    rows = -(-lengths // CHAIN)
    shift = (np.cumsum(rows) - rows) * CHAIN - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths), int(rows.sum())


def marginals(emission: np.ndarray, real: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains in the rows of ``emission``.

    ``emission`` holds the log odds of the toxic label, ``real`` tells words from padding
    at the end of a chain, and ``turn`` holds the potentials of label pairs. Returns the
    probability of the toxic label at every place and the expected number of label pairs.
    """
    chains, steps = emission.shape
    toxic = 1 / (1 + np.exp(-np.clip(emission, -30, 30)))
    own = np.stack([1 - toxic, toxic], axis=2)
    forward, backward = np.empty((steps, chains, 2)), np.ones((steps, chains, 2))
    forward[0] = own[:, 0]
    for t in range(1, steps):
        step = (forward[t - 1] @ turn) * own[:, t]
        forward[t] = step / step.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        step = (own[:, t + 1] * backward[t + 1]) @ turn.T
        backward[t] = np.where(real[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pair = forward[:-1, :, :, None] * turn * (own.transpose(1, 0, 2)[1:] * backward[1:])[:, :, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1].T, (pair * real.T[1:, :, None, None]).sum(axis=(0, 1))


@dataclass
class Model:
    """Fitted weights: features, bias, label pairs, and the logistic weights of the document score."""

    weights: np.ndarray
    bias: float
    turn: np.ndarray
    score: np.ndarray

    def emission(self, word: str) -> float:
        return self.bias + float(self.weights[features(word)].sum())

    def tag(self, odds: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of the toxic label for every word of every text, from the words' log odds."""
        lengths = [len(o) for o in odds]
        place, rows = _chains(lengths)
        if not rows:
            return odds
        emission, real = np.zeros(rows * CHAIN), np.zeros(rows * CHAIN, bool)
        emission[place], real[place] = np.concatenate(odds), True
        found, _ = marginals(emission.reshape(-1, CHAIN), real.reshape(-1, CHAIN), self.turn)
        return np.split(found.ravel()[place], np.cumsum(lengths)[:-1])

    def document_score(self, found: np.ndarray) -> float:
        """Score from 0 to 1 from the words that are likelier toxic than not."""
        return float(1 / (1 + np.exp(-_evidence(found) @ self.score)))


def _evidence(found: np.ndarray) -> np.ndarray:
    hits = found[found >= 0.5]
    return np.array([1.0, math.log1p(hits.sum()), hits.max(initial=0.0)])


class _Emissions(dict):
    """Log odds of words under a model, worked out when first asked for."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        odds = self[word] = self.model.emission(word)
        return odds

    def of(self, text: str) -> np.ndarray:
        """Log odds of all words of a text, in order."""
        return np.array([self[w] for w in _words(text)], np.float64)


def _marked_words(texts: list[np.ndarray], toxic: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Words with a feature that toxic texts hold so much more often that chance is ruled out.

    ``texts`` holds the distinct word numbers of each text, ``columns`` the features of each word.
    """
    held = [np.unique(columns[t]) for t in texts]
    counts = np.stack([np.bincount(np.concatenate([h for h, y in zip(held, toxic) if y == label]), minlength=FEATURES) for label in (0, 1)])
    share, total = toxic.mean(), counts.sum(axis=0)
    own = np.clip(counts[1] / np.maximum(total, 1), 1e-9, 1 - 1e-9)
    surprise = total * (own * np.log(own / share) + (1 - own) * np.log((1 - own) / (1 - share)))
    marked = np.zeros(FEATURES, bool)
    # Weaker evidence counts only in toxic texts that hold no marker yet.
    for threshold in (math.log((total > 0).sum()) + 5, 8.0):
        among = np.zeros(FEATURES, bool)
        for h, y in zip(held, toxic):
            if y and not marked[h].any():
                among[h] = True
        marked |= among & (own > 0.9) & (surprise > threshold)
    return marked[columns].any(axis=1)


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Fit a model to whole texts and their labels. Without both labels it scores every text alike, as not toxic."""
    label = np.asarray(toxic, bool)
    rate = ((0 if label.all() else label.sum()) + 0.5) / (max(len(label), 1) + 1)
    model = Model(np.zeros(FEATURES), -8.0, np.ones((2, 2)), np.array([math.log(rate / (1 - rate)), 0.0, 0.0]))
    if not label.any() or label.all():
        return model
    vocabulary: dict[str, int] = {}
    numbers = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in _words(t)], np.int32) for t in texts]
    columns = np.array([features(w) for w in vocabulary], np.int32).reshape(-1, 1 + len(PREFIXES))
    del vocabulary
    is_marked = _marked_words([np.unique(n) for n in numbers], label, columns)

    # Chains with marked words and as many others, each a row of word numbers.
    rows = [(n[i : i + CHAIN], y) for n, y in zip(numbers, label) for i in range(0, len(n), CHAIN)]
    rows.sort(key=lambda r: (not (r[1] and is_marked[r[0]].any()), zlib.crc32(r[0].tobytes())))
    hits = sum(bool(y and is_marked[r].any()) for r, y in rows)
    rows = rows[: min(hits, FIT_CHAINS // 2)] + rows[hits : hits + FIT_CHAINS // 2]
    place, chains = _chains([len(r) for r, _ in rows])
    word, real, truth = np.zeros(chains * CHAIN, np.int64), np.zeros(chains * CHAIN, bool), np.zeros(chains * CHAIN)
    word[place], real[place] = np.concatenate([r for r, _ in rows]), True
    truth[place] = np.concatenate([is_marked[r] & y for r, y in rows])
    used, slot = np.unique(word[place], return_inverse=True)
    chosen, truth, grid = columns[used], truth.reshape(-1, CHAIN), real.reshape(-1, CHAIN)
    held = grid[:, 1:]
    pairs = np.array([[(((truth[:, :-1] == a) & (truth[:, 1:] == b)) & held).sum() for b in (0, 1)] for a in (0, 1)])

    weights, turn = np.zeros(FEATURES), np.zeros((2, 2))
    bias, speed = -3.0, [np.zeros(FEATURES), np.zeros((2, 2)), 0.0]
    for _ in range(ROUNDS):
        emission = np.zeros(chains * CHAIN)
        emission[place] = (bias + weights[chosen].sum(axis=1))[slot]
        found, expected = marginals(emission.reshape(-1, CHAIN), grid, np.exp(turn))
        error = np.bincount(slot, (truth - found).ravel()[place], len(used))
        by_feature = np.bincount(chosen.ravel(), np.repeat(error, chosen.shape[1]), FEATURES) - 0.01 * weights
        by_pair, by_bias = pairs - expected - 0.1 * turn, error.sum()
        # Steps shrink with the gradients seen so far.
        for i, g in enumerate((by_feature, by_pair, by_bias)):
            speed[i] = speed[i] + g * g
        weights += 0.5 * by_feature / np.sqrt(speed[0] + 1e-8)
        turn += 0.2 * by_pair / np.sqrt(speed[1] + 1e-8)
        bias += 0.5 * by_bias / math.sqrt(speed[2] + 1e-8)
    model = Model(weights, float(bias), np.exp(turn), model.score)

    odds = model.bias + weights[columns].sum(axis=1)
    seen = np.array([_evidence(found) for n in numbers for found in model.tag([odds[n]])])
    score = model.score.copy()
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-seen @ score))
        ridge = np.diag([1e-3, 0.05, 0.05])
        hessian = (seen * (p * (1 - p))[:, None]).T @ seen + ridge
        score += np.clip(np.linalg.solve(hessian, seen.T @ (label - p) - ridge @ score), -2, 2)
    model.score = score
    return model


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit a model on a bounded sample of the labelled documents that are not held out.

    ``labels`` holds ``doc_id`` and ``toxic``. At most ``sample_documents`` documents are
    taken, in the order of a hash of their ids. A document whose text would take the sample
    past ``SAMPLE_CHARACTERS`` is passed over, and later ones that fit are still taken. Null
    labels and ids are ignored, a null text counts as empty.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    chosen = sample_by_hash(known, "doc_id", sample_documents)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    # Lengths come first, so that only texts that fit pass through the driver.
    sizes = texts.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size")).select("doc_id", "size", F.xxhash64("doc_id").alias("at"))
    fitting, left = [], SAMPLE_CHARACTERS
    for row in sorted(sizes.collect(), key=lambda r: (r["at"], r["doc_id"])):
        if row["size"] <= left:
            fitting.append((row["doc_id"],))
            left -= row["size"]
    kept = documents.sparkSession.createDataFrame(fitting, texts.select("doc_id").schema)
    rows = texts.join(F.broadcast(kept), "doc_id").select(F.xxhash64("doc_id").alias("at"), "text", "toxic").toLocalIterator()
    taken = sorted((r["at"], r["text"], r["toxic"]) for r in rows)
    return fit([t for _, t, _ in taken], [y for _, _, y in taken])


@lru_cache(maxsize=1)
def _worker_model(packed: bytes) -> tuple[Model, _Emissions]:
    """The model and its word cache, kept by a worker process across tasks."""
    model = pickle.loads(packed)
    return model, _Emissions(model)


def score(text: Column, model: Model) -> Column:
    """Toxicity of whole texts: a struct of ``score`` and the offending ``spans``.

    The score runs from 0 to 1. Spans are the code-point offsets, end exclusive, of words
    that are likelier toxic than not. A null text counts as empty and has no spans.
    """
    packed = pickle.dumps(model)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        fitted, emissions = _worker_model(packed)
        rows = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            block = [t or "" for t in texts.iloc[i : i + TEXTS_AT_ONCE]]
            for t, found in zip(block, fitted.tag([emissions.of(t) for t in block])):
                hits = set(np.flatnonzero(found >= 0.5).tolist())
                places = [m.span() for k, m in enumerate(WORD.finditer(t)) if k in hits] if hits else []
                rows.append((fitted.document_score(found), [{"start": a, "end": b} for a, b in places]))
        return pd.DataFrame(rows, columns=["score", "spans"])

    return tagged(text)
