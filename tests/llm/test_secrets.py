"""Secret scans: rules against plain regular expressions, the tagger against all tag sequences.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from gridcast.llm import queries
from gridcast.llm.secrets import RULES, find_secrets, rule_spans
from gridcast.llm.tagging import ChainModel, best_tags, fit_chains
from gridcast.llm.word_hashing import text_bytes

ASSIGN = re.compile(r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
PARTS = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "apiKey", " ", "  ", "\n", "=", ":", '"', "'", "abc", "12345678", "x/Y+z=.-_", "é", "ſecret", "toKen",
         "AKIA", "ABCDEFGH1234", "Q" * 9, "a1b2c3d4" * 4, "f" * 16, "0" * 31, "g", "日本", ","]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_rules_find_what_regular_expressions_find():
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]
    data, offsets = text_bytes(pa.array(texts))
    found = [[] for _ in texts]
    for start, kind, end, _ in rule_spans(data, offsets):
        i = int(np.searchsorted(offsets, start, "right")) - 1
        text = texts[i].encode()
        found[i].append((len(text[: start - offsets[i]].decode()), kind, len(text[: end - offsets[i]].decode())))
    assert found == [plain_spans(t) for t in texts]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_tagger_finds_keys_that_no_rule_names(spark, scratch):
    rng = random.Random(4)
    key = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(40))
    texts = [f'{words(rng, 60)} token = "{key()}" {words(rng, 60)}' for _ in range(150)] + [words(rng, 120) + " 12 July 2024 " + words(rng, 9) for _ in range(150)]
    hidden = [key() for _ in range(40)]
    texts += [f'{words(rng, 50)} signature = "{h}" {words(rng, 50)}' for h in hidden] + [None, "", "=", "token"]
    spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.document_secrets(spark, scratch).collect()}
    assert len(rows) == len(texts)
    tagged = {i: [(texts[i] or "")[int(s.split(":")[1]) : int(s.split(":")[2])] for s in r["spans"].split(",") if s.startswith("tagged")] for i, r in rows.items()}
    caught = sum(h in tagged[300 + i] for i, h in enumerate(hidden))
    assert caught >= 32, caught
    assert sum(map(len, (tagged[i] for i in range(300)))) <= 3
    for i, text in enumerate(texts):
        listed = ",".join(f"{RULES[k]}:{a}:{b}" for a, k, b in plain_spans(text or ""))
        assert rows[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert (rows[i]["n_assign"], rows[i]["n_access"]) == (listed.count("assign"), listed.count("access"))


def test_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words"), (None, None)], "doc_id long, text string")
    assert [r["secrets"] for r in find_secrets(docs).collect()] == [[], []]
    assert find_secrets(docs.limit(0)).count() == 0


def test_best_tags_are_those_of_all_sequences():
    rng = np.random.default_rng(5)
    for _ in range(30):
        model = ChainModel(np.zeros((1, 3), np.float32), rng.normal(size=(3, 3)).astype(np.float32))
        scores = rng.normal(size=(12, 3)).astype(np.float32) + np.where(rng.random((12, 1)) < 0.4, [[9, 0, 0]], 0).astype(np.float32)
        bounds, found = np.array([0, 5, 5, 12]), []
        for a, b in zip(bounds[:-1], bounds[1:]):
            def total(tags, a=a):
                path = (0, *tags, 0)
                return sum(model.transition[p, q] for p, q in itertools.pairwise(path)) + sum(scores[a + i, t] for i, t in enumerate(tags))

            found += max(itertools.product(range(3), repeat=b - a), key=total) if b > a else []
        assert best_tags(model, scores, bounds).tolist() == found


def test_fitted_chains_learn_a_rule_about_neighbours():
    rng = np.random.default_rng(6)
    seen = rng.integers(0, 3, (200, 10))
    tags = np.zeros_like(seen)
    tags[:, 1:] = (seen[:, 1:] == 2) & (seen[:, :-1] == 1)
    before = np.pad(seen, ((0, 0), (1, 0)))[:, :-1]
    features = np.stack([seen * 3 + before], -1)
    model = fit_chains(features, tags, 9, 2)
    assert (best_tags(model, model.scores(features.reshape(-1, 1)), np.arange(0, 2001, 10)) == tags.ravel()).mean() > 0.99
