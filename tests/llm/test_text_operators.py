"""Small tables with odd rows for the text operators; every text here is made up for the tests."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from cirrus.llm import bpe, chat, licenses, mixing, order_minhash, secrets, simhash, token_counts, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, source string, copies string, fingerprint string"


def _documents(spark, texts):
    """Documents with extra columns whose names operators use for themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t", "one", "one two", "One  TWO", "a" * 50_000, "çé   ü '", "x y z " * 3000, "one", None]


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_any_five_positions_hold_a_group():
    for five in itertools.combinations(range(8), 5):
        assert any(set(group) <= set(five) for group in simhash.GROUPS)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") * 3 for _ in range(900)]
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 900, 45)]
    texts = ODD_TEXTS + near + near[:5]
    prints = [_simhash(t) for t in texts]
    reach = list(range(len(texts)))
    for _ in texts:
        reach = [min(reach[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    rows = simhash.near_duplicates(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", reach[i]) for i, p in enumerate(prints)
    }
    kept = simhash.keep_one_per_group(_documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "copies", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(reach))


def test_one_text_stays_per_group_whatever_its_id(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, None), (9, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (9, "")]


def test_chats_read_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|", "<\\\\|<|", "", None, "<<||", "é\n"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(itertools.cycle(["user", "assistant"]), texts))]
    rows += [(2, 0, "assistant", "first"), (3, None, None, None), (4, 1, "user", "same"), (4, 1, "user", "same")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(table).collect()}
    lines = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows[: len(texts)])
    learnt = "".join(t or "" for _, _, role, t in rows[: len(texts)] if role == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert {i: (r.n_turns, r.in_order) for i, r in found.items()} == {1: (7, True), 2: (1, False), 3: (1, False), 4: (2, False)}
    assert chat.chat_digests(table.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_rows(spark):
    texts = [" ".join(["w"] * (1 + i % 17)) for i in range(600)] + ODD_TEXTS
    documents = _documents(spark, texts)
    plan = mixing.plan_copies(documents).toPandas()
    assert len(plan) == len(texts) and plan["copies"].max() <= 2
    for _, rows in plan.groupby(plan["source"].fillna("none")):
        taken = (rows["size"] * rows["copies"]).sum()
        assert rows["target"].iloc[0] <= 2 * rows["source_size"].iloc[0] + 1e-6
        assert abs(taken - rows["target"].iloc[0]) <= rows["size"].max()
    assert plan.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * plan["size"].sum())
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns and mixed.count() == plan["copies"].sum()
    assert mixing.plan_copies(documents.limit(0)).count() == 0


def test_mix_targets_match_refilling_by_hand(spark):
    sizes = {"a": 10, "b": 500, "c": 40, "d": 0, "e": 900, "f": 30, None: 70}
    weights = dict(zip(sizes, itertools.cycle([3, 1, 2])))
    targets, open_sources = {}, set(sizes)
    while True:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        open_sources -= full
    targets |= {s: level * weights[s] for s in open_sources}
    rows = mixing.source_targets(spark.createDataFrame([*sizes.items()], "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(targets)


def test_encoding_is_exact(spark):
    ranks = bpe.read_ranks(bpe.ranks_path())
    library = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, letters = random.Random(5), "abstrevlmd'' '  \n\t\r\x1c\x85　é1९½.,!<|\U0001F600́Ⅷ"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(3000)]
    tokens = _documents(spark, texts).select("doc_id", bpe.encode(F.col("text"), ranks).alias("tokens"))
    rows = tokens.select("doc_id", "tokens.ids", bpe.decode(F.col("tokens"), ranks).alias("text")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.text) == text.encode()
    assert bpe.round_trip(_documents(spark, texts), ranks).count() == len(texts)


def test_token_counts_come_from_the_cache(spark, tmp_path):
    model = token_counts.read_model()
    processor = token_counts.sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + ["a  b ", "  a", "a▁ b", "b   ", "<s> x</s>"]
    for _ in range(2):
        rows = token_counts.count_tokens(_documents(spark, texts), model, str(tmp_path)).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(processor.encode(t or "")) for i, t in enumerate(texts)}
    stored = spark.read.parquet(f"{tmp_path}/*")
    assert stored.count() == len({t or "" for t in texts})


def test_secrets_are_found_and_masked(spark):
    words = "the quick gardener waters seventeen strawberries beside understanding neighbourhoods " * 30
    texts = [
        words + 'API_KEY: "abcd1234efgh" and token=short then ' + "0123456789abcdef" * 2,
        "é AKIAABCDEFGHIJKL234 AKIA1 " + words,
        words + " x9Kq2LmZ7vRt4BpW8sYd ",
        *ODD_TEXTS,
    ]
    documents = _documents(spark, texts)
    ratios = secrets.train(secrets.labelled_samples(documents.where("doc_id != 2")))
    found = documents.select("doc_id", "text", secrets.find_secrets(F.col("text"), ratios).alias("spans"))
    rows = found.select("*", secrets.redact(F.col("text"), F.col("spans")).alias("clean")).orderBy("doc_id").collect()
    named = [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows]
    assert named[0] == [("assign", 'API_KEY: "abcd1234efgh'), ("hex", "0123456789abcdef" * 2)]
    assert named[1] == [("access", "AKIAABCDEFGHIJKL234")]
    assert named[2] == [("random", "x9Kq2LmZ7vRt4BpW8sYd")]
    assert rows[1].clean == texts[1].replace("AKIAABCDEFGHIJKL234", "[SECRET]")
    # A long run of one hexadecimal digit has the form of a digest.
    assert [r.clean for r in rows[3:]] == ["[SECRET]" if t == "a" * 50_000 else t for t in ODD_TEXTS]


def test_places_of_random_strings_among_ordinary_ones(spark):
    # Made-up keys between long ordinary words; null, empty and repeated texts stay as they are.
    keys = ["x9Kq2LmZ7vRt4BpW8sYd", "Qz7Lw3XkV9bNc5TjR1mG"]
    text = f"misunderstandings {keys[0]} neighbourhood-watch é {keys[1]} {keys[0]} understandingly"
    words = "the quick gardener waters seventeen strawberries beside understanding neighbourhoods " * 30
    documents = _documents(spark, [text, text, None, "", "misunderstandings", words, f"token={keys[0]} secret={keys[1]}"])
    ratios = secrets.train(secrets.labelled_samples(documents.where("doc_id > 1")))
    found = {r.doc_id: r.secrets for r in secrets.scan_documents(documents, ratios).collect()}
    places = [(s.kind, text[s.start : s.end]) for s in found[0]]
    assert places == [("random", keys[0]), ("random", keys[1]), ("random", keys[0])]
    assert found[1] == found[0] and all(found[i] == [] for i in range(2, 6)) and len(found[6]) == 2


def test_samples_around_fixed_forms(spark):
    # Made-up values: a form too short to count is cut out, too, and so is one that ends a longer word.
    texts = ["gardening my_password=ab strawberries", "prefixed_AKIAABCDEFGHIJKL234 gardening", "gardening", None, ""]
    samples = secrets.labelled_samples(_documents(spark, texts)).collect()
    assert sorted((r.value, r.is_random) for r in samples) == sorted(
        [("gardening", False), ("strawberries", False), ("prefixed_", False), ("AKIAABCDEFGHIJKL234", True), ("gardening", False), ("gardening", False)]
    )


def test_forms_without_a_group_are_extracted_once():
    assert str(secrets.fixed_form_spans(F.col("text"))).count("regexp_extract_all") == len(secrets.FORMS) + 1


def test_secret_models_count_all_documents(spark):
    # Made-up passwords, one in each document.
    documents = spark.range(5000).selectExpr("id AS doc_id", "concat('password=Zq', 10000000 + id) AS text")
    assert secrets.labelled_samples(documents).where("is_random").count() == 5000


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(700):
        words = rng.choices(plain, k=rng.randint(5, 90))
        if i % 4 == 0:  # made-up insults share a beginning
            words[rng.randrange(len(words))] = "zxqu" + rng.choice(plain)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    scored = table.select("*", toxicity.is_held_out(F.col("doc_id")).alias("held"), toxicity.score(F.col("text"), model).alias("s"))
    held = [r for r in scored.collect() if r.held]
    assert np.mean([(r.s.score >= toxicity.TOXIC) == bool(r.toxic) for r in held]) > 0.95
    assert all(r.text[p.start : p.end].startswith("zxqu") for r in held for p in r.s.spans)
    odd = _documents(spark, ODD_TEXTS).select(toxicity.score(F.col("text"), model)["score"].alias("score")).collect()
    assert all(0 <= r.score < toxicity.TOXIC for r in odd)


def test_toxicity_learns_past_long_texts(spark, monkeypatch):
    # Made-up texts; the long ones come first and do not fit the sample.
    rows = [(i, "calm " * 20_000, 0) for i in range(10)]
    rows += [(i, f"calm w{i % 7} " + ("zxquab" if i % 3 == 0 else "kind"), int(i % 3 == 0)) for i in range(10, 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_CHARACTERS", 50_000)
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    scored = table.where("doc_id >= 10").select("toxic", toxicity.score(F.col("text"), model)["score"].alias("score")).collect()
    assert all((r.score >= toxicity.TOXIC) == bool(r.toxic) for r in scored)


def test_toxicity_without_both_labels_rejects_nothing():
    for texts, labels in [([], []), (["a b"], [0]), (["a b", "c"], [1, 1])]:
        assert toxicity.fit(texts, labels).document_score(np.zeros(3)) < toxicity.TOXIC


def test_order_minhash_follows_edits():
    rng = random.Random(4)
    text = "".join(rng.choices("abcdefgh ", k=4000))
    def like(other):
        return np.mean(np.frombuffer(order_minhash.signature(text), "u2") == np.frombuffer(order_minhash.signature(other), "u2"))
    edited, swapped = text[:3900] + "x" * 100, text[2000:] + text[:2000]
    assert like(text) == 1 and like(edited) > 0.8 and like(text[::-1]) < 0.1
    assert like(swapped) < like(edited)
    assert order_minhash.signature(None) == order_minhash.signature("") != order_minhash.signature("a")


def test_licenses_inside_long_texts(spark):
    filler = " ".join(f"w{i}" for i in range(700))
    texts = [f"{filler} {notice} {filler}" for _, notice in licenses.NOTICES] + ODD_TEXTS
    found = licenses.find_licenses(_documents(spark, texts), licenses.notice_templates(spark)).collect()
    assert {(r.doc_id, r.template, r.containment) for r in found} == {(i, i, 1.0) for i in range(len(licenses.NOTICES))}


def test_licenses_named_in_one_line(spark):
    named = {
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0-only"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0-only"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
        "Licensed under the Apache License, Version 2.0.": {"Apache-2.0"},
        "Released under the MIT License.": {"MIT"},
        "All rights reserved.": {"LicenseRef-All-Rights-Reserved"},
        "available under a Creative Commons Attribution-ShareAlike 3.0 Unported Licence": {"CC-BY-SA-3.0"},
        "under the terms of the GNU Lesser General Public Licence v2.1 or later": {"LGPL-2.1-or-later"},
        "// SPDX-License-Identifier: AGPL-3.0-only": {"AGPL-3.0-only"},
        "under the 3-clause BSD license": {"BSD-3-Clause"},
        "licensed under either of the Apache License 2.0 or the MIT license": {"Apache-2.0", "MIT"},
        "under MIT supervision, unlike the MIT License or CC BY 4.0": set(),
    }
    filler = " ".join(f"w{i}" for i in range(300))
    texts = [f"{filler}\n{line}\n{filler}" for line in named] + list(named)
    found = licenses.find_licenses(_documents(spark, texts), licenses.notice_templates(spark)).collect()
    assert len(found) == len({(r.doc_id, r.license) for r in found})
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == [*named.values()] * 2


def test_notices_match_brute_force_containment(spark):
    rng = random.Random(9)
    # Public notices with made-up changes: single words replaced, or the end cut off.
    texts = []
    for _, notice in licenses.NOTICES:
        for changes in (0, 1, 1, 1, 2, 3):
            words = notice.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(["before"] * 90 + words + ["after"] * 50))
        texts.append(notice[: len(notice) * 7 // 8])

    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    wanted = {}
    for i, text in enumerate(texts):
        for j, (_, notice) in enumerate(licenses.NOTICES):
            known = shingles(notice)
            share = len(known & shingles(text)) / len(known) if known else 0
            if share >= licenses.MIN_CONTAINMENT:
                wanted[i, j] = pytest.approx(share)
    templates = licenses.notice_templates(spark)
    notices = {t["template"] for t in templates if t["shingles"]}
    found = licenses.find_licenses(_documents(spark, texts), templates).collect()
    assert {(r.doc_id, r.template): r.containment for r in found if r.template in notices} == wanted and len(wanted) > 10


def test_statements_across_windows_and_in_a_row(spark):
    line = "under the GPL, version 2 or later or the MIT License, or CC BY 4.0"
    texts = ["w " * i + line for i in range(60)] + ["or the MIT License", "under the GPL v2 but or the MIT License", "the " * 20_000 + line]
    found = licenses.find_licenses(_documents(spark, texts), licenses.notice_templates(spark)).collect()
    held = [{r.license for r in found if r.doc_id == i} for i in range(len(texts))]
    every = {"GPL-2.0-or-later", "MIT", "CC-BY-4.0"}
    assert held == [every] * 60 + [set(), {"GPL-2.0-only"}, every]
    repeated = spark.createDataFrame([(None, line)] * 3 + [(1, None), (1, "")], "doc_id long, text string")
    assert licenses.find_licenses(repeated, licenses.notice_templates(spark)).count() == 3
    assert licenses.find_licenses(repeated.limit(0), licenses.notice_templates(spark)).count() == 0


def test_long_tokens_are_scanned_in_linear_time(spark):
    # A made-up file embedded in a text as one token of a million characters.
    token = "".join(random.Random(8).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1_000_000))
    rows = [(1, f"see {token} here"), (2, "password=Zk39qLw8 " * 50), (3, "ordinary neighbourhoods " * 50)]
    started = time.perf_counter()
    found = secrets.scan_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert time.perf_counter() - started < 60
    assert {r.doc_id: len(r.secrets) for r in found if r.doc_id > 1} == {2: 50, 3: 0}
