"""The vectorised text models equal plain loops over small inputs."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import quality
from gridcast.llm.embedding_dedup import nearest_references, reference_points
from gridcast.llm.language_id import best_paths, identify_languages
from gridcast.llm.quality import CHANNELS, FILTERS, HALF, LEAD, STRIDE, WIDTH, ByteNetwork
from gridcast.llm.vectors import unit

TEXTS = ["", "one", "é" * 200, "a longer text, over several chunks. " * 30, None, "x" * (HALF - LEAD), "x" * (HALF - LEAD + 1)]


def test_network_scores_equal_filters_moved_by_hand(monkeypatch):
    rng = np.random.default_rng(3)
    shapes = [(256, CHANNELS), (WIDTH * CHANNELS, FILTERS), (FILTERS,), (2 * FILTERS,), (1,)]
    network = ByteNetwork(*[rng.normal(size=s).astype(np.float32) * np.float32(0.3) for s in shapes])
    expected = []
    for text in TEXTS:
        data = bytes(LEAD) + (text or "").encode()
        n = -(-len(data) // HALF)
        data += bytes(n * HALF + WIDTH - len(data))
        chunks = []
        for i in range(n):
            starts = range(i * HALF, min(i + 2, n) * HALF, STRIDE)
            seen = [network.embedding[list(data[s : s + WIDTH])].reshape(-1) @ network.filters + network.shift for s in starts]
            chunks.append(np.maximum(np.max(seen, 0), 0))
        expected.append(np.concatenate([np.mean(chunks, 0), np.max(chunks, 0)]) @ network.weights + network.bias[0])
    for halves in (2000, 3):
        monkeypatch.setattr(quality, "SCORED_HALVES", halves)
        # The byte after a text's last half belongs to the next text's zero lead, so neighbours change nothing.
        assert network.logits(pa.array(TEXTS)) == pytest.approx(np.array(expected), rel=1e-4, abs=1e-4)


def test_language_paths_equal_the_best_of_all_paths():
    rng = np.random.default_rng(5)
    lengths, languages, penalty = [4, 0, 1, 6], 3, 1.5
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(0, 2, (bounds[-1], languages)).astype(np.float32)
    found = best_paths(scores, bounds, penalty)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        def value(path):
            return sum(scores[start + i, s] for i, s in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

        best = max(product(range(languages), repeat=int(end - start)), key=value)
        assert tuple(found[start:end]) == best


def test_rare_language_tags_are_left_out_of_the_model(spark):
    rows = [(i, "the cat sat on the mat", "en") for i in range(5)] + [(i, "der Hund und die Katze", "de") for i in range(5, 9)]
    docs = spark.createDataFrame([*rows, (9, "le chat est sur la table", "typo"), (10, "und die Katze", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, docs, most_languages=2).collect()}
    assert len(found) == 11 and set(found.values()) == {"en", "de"} and found[0] == "en" and found[10] == "de"


def test_vectors_with_a_common_direction_keep_their_reference_points():
    rng = np.random.default_rng(1)
    common = unit(rng.normal(size=(1, 64))) * 1.5
    texts = unit(common + rng.normal(size=(4000, 64)) / 8)
    assert (texts[:500] @ texts[:500].T).mean() > 0.65
    aside = rng.normal(size=(1000, 64))
    aside = unit(aside - (aside * texts[:1000]).sum(1, keepdims=True) * texts[:1000])
    copies = 0.98 * texts[:1000] + np.sqrt(1 - 0.98**2) * aside
    mean, points = reference_points(texts[:600], 64)
    assert len(points) == 64
    first, second = (nearest_references(v, mean, points) for v in (texts, copies))
    assert np.bincount(first.ravel()).max() < 0.25 * len(texts)
    shared = [len(np.intersect1d(a, b)) >= 2 for a, b in zip(first, second)]
    assert np.mean(shared) > 0.99
