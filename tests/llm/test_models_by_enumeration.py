"""The random field and the order-sensitive sketches against versions that try every case; all texts are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cirrus.llm import order_minhash, toxicity


@pytest.mark.parametrize("seed", range(5))
def test_marginals_equal_the_sum_over_all_labellings(seed):
    rng = np.random.default_rng(seed)
    lengths, steps = [1, 4, 7, 7], 7
    emission, turn = rng.normal(0, 2, (len(lengths), steps)), np.exp(rng.normal(0, 1, (2, 2)))
    real = np.arange(steps) < np.array(lengths)[:, None]
    found, pairs = toxicity.marginals(emission, real, turn)
    wanted_pairs = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        total, toxic, turns = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=n):
            steps_taken = list(zip(labels, labels[1:]))
            weight = np.exp(np.dot(labels, emission[row, :n])) * np.prod([turn[s] for s in steps_taken])
            total += weight
            toxic += weight * np.array(labels)
            for s in steps_taken:
                turns[s] += weight
        assert np.allclose(found[row, :n], toxic / total)
        wanted_pairs += turns / total
    assert np.allclose(pairs, wanted_pairs)


def _numbered(text):
    seen, found = {}, []
    for i in range(max(len(text) - order_minhash.KMER + 1, 1)):
        kmer = text[i : i + order_minhash.KMER]
        seen[kmer] = seen.get(kmer, 0) + 1
        found.append((kmer, seen[kmer]))
    return found


def _likeness(a, b, rng, orders=400):
    """Share of random orders of all numbered k-mers under which both texts hold the same first two in the same order."""
    a, b = _numbered(a), _numbered(b)
    every, same = sorted({*a, *b}), 0
    for _ in range(orders):
        rank = dict(zip(every, rng.sample(range(len(every)), len(every))))
        first = [sorted(sorted(range(len(t)), key=lambda i: rank[t[i]])[:2]) for t in (a, b)]
        same += [a[i] for i in first[0]] == [b[i] for i in first[1]]
    return same / orders


def test_sketches_agree_as_often_as_random_orders_do():
    rng = random.Random(11)
    errors = []
    for edits in (0, 1, 2, 4, 8, 60) * 4:
        text = "".join(rng.choices("abcd ", k=120))
        changed = list(text)
        for _ in range(edits):
            changed[rng.randrange(len(changed))] = rng.choice("abcdxyz")
        if edits == 8:
            changed = changed[60:] + changed[:60]
        other = "".join(changed)
        a, b = (np.frombuffer(order_minhash.signature(t), "u2") for t in (text, other))
        errors.append((a == b).mean() - _likeness(text, other, rng))
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.25
