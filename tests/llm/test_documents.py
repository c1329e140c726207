"""Operators on documents against brute-force versions, over small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridcast.llm import minhash_dedup, source_mixing
from gridcast.llm.components import connected_components
from gridcast.llm.language_id import identify_languages
from gridcast.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from gridcast.llm.packing import pack_documents
from gridcast.llm.quality import score_quality
from gridcast.llm.source_mixing import mix_sources, source_rates
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.toxicity import score_toxicity
from gridcast.llm.training_sample import release_memory

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# lang, source and repetition are there to clash with columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, repetition string"


def made_up_rows(seed: int = 1) -> list[tuple]:
    """Random words with copies, near copies and shared passages, and texts that are odd in one way or another."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "élan", "it's", "42", "straße", "x", "ünder", "$$$", "<|endoftext|>", "日本語", "éte"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t", "  "]) for _ in range(n))
    passage, texts = text(40), [text(rng.randint(1, 90)) for _ in range(25)]
    for _ in range(12):
        base = rng.choice(texts).split(" ")
        base[rng.randrange(len(base))] = "changed"
        texts.append(" ".join(base))
    texts += [t + " " + passage for t in texts[:6]] + texts[3:8] + [text(20_000)]
    texts += [None, "", "   \n", "one", "one", "ONE", "a b c d", "A B c d", "a\x1cb \x1c!", " ", "word" * 3000]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_are_those_of_the_library(docs, rows, empty):
    path, library = tokenizer("byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in count_tokens(docs, path).collect()}
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[doc_id]["n_tokens"], got[doc_id]["n_bytes"], got[doc_id]["over_limit"]) == (n, len((text or "").encode()), n > 512), text
    assert count_tokens(empty, path).count() == 0


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    path, library = tokenizer("word_bpe_49k.json")
    found = pack_documents(docs, path).toPandas()
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = found[found.doc_id == doc_id].sort_values("start")
        assert list(pieces.start) == list(np.cumsum(pieces.length) - pieces.length) and pieces.length.sum() == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(pieces.start, pieces.length, pieces.ids_crc32, strict=True))
    sequences = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(list(s.offset) == list(np.cumsum(s.length) - s.length) and s.length.sum() <= 2048 for _, s in sequences)
    assert pack_documents(empty, path).count() == 0


def test_repeated_passages_against_all_windows(docs, rows, empty):
    first: dict[tuple, int] = {}
    split = {i: WORD.findall(t or "") for i, t, *_ in rows}
    for i in sorted(split):
        for at in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][at : at + 13]), i)
    got = remove_repeated_passages(docs)
    assert got.columns == [c for c in docs.columns if c != "n_words"] + ["n_words", "n_removed"]
    for r in got.collect():
        words = split[r["doc_id"]]
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < r["doc_id"] for k in range(13)}
        assert WORD.findall(r["text"] or "") == [w for k, w in enumerate(words) if k not in gone]
        assert (r["n_words"], r["n_removed"], r["n_chars"]) == (len(words), len(gone), len(r["text"] or ""))
    assert remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_against_all_pairs(docs, rows, empty, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCUMENTS", block)
    sets = {}
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    assert {i: (r["component_id"], r["n_shingles"], r["kept"]) for i, r in got.items()} == {i: (g, len(sets[i]), g == i) for i, g in group.items()}
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(group.values())
    assert near_duplicate_groups(empty).count() == 0


def test_null_ids_and_repeated_rows_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (7, text)], "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(docs).collect()) == [0, 4, 4]
    cut = {(r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    assert cut == {(None, 0), (4, 0), (7, 30)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_sources_meet_their_weights(spark, empty, monkeypatch):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('x', 99) text", "if(id < 5000, 'big', if(id < 5990, 'small', null)) source")
    mixed = mix_sources(docs, {"big": 1, "small": 3}, passes=5.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(7500, rel=0.05) and counts["small"] == pytest.approx(22500, rel=0.05) and None not in counts
    # The counts of one source follow the Poisson distribution: its variance is its mean.
    drawn = Counter(r["doc_id"] for r in mixed.where("source = 'small'").collect())
    assert np.var([drawn[i] for i in range(5000, 5990)]) == pytest.approx(22500 / 990, rel=0.2)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs.repartition(7), {"big": 1, "small": 3}, passes=5.0).collect()))
    monkeypatch.setattr(source_mixing, "BROADCAST_SOURCES", 0)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs, {"big": 1, "small": 3}, passes=5.0).collect()))
    assert source_rates(docs).agg(F.sum("weight")).first()[0] == pytest.approx(1)
    assert mix_sources(empty).count() == 0 and mix_sources(docs, {}).count() == 0


def labelled(spark, mark, n=240):
    """Made-up texts of which every third one holds ``mark``."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ta", "re", "mi", "so", "lu"]) for _ in range(3))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = mark(rng)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_finds_misspelled_insults(spark, empty):
    # Made-up insults for the test.
    docs = labelled(spark, lambda rng: rng.choice(["grumbleface", "nitwitted"]))
    labels = docs.where("doc_id < 180").selectExpr("doc_id", "label toxic")
    held = score_toxicity(docs, docs, labels).where("doc_id >= 180").collect()
    assert np.mean([r["toxic"] == bool(r["label"]) for r in held]) > 0.9
    new = spark.createDataFrame([(1, "tareta grumblefase misolu"), (2, None), (3, "")], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in score_toxicity(new, docs, labels).collect()}
    assert scored[1]["toxic"] and 0 <= scored[2]["toxic_score"] == scored[3]["toxic_score"] <= 1
    assert score_toxicity(empty, docs, labels).count() == 0
    assert [r["toxic_score"] for r in score_toxicity(new, docs, labels.limit(0)).collect()] == [0, 0, 0]


def test_toxicity_fit_gives_its_memory_back(spark):
    def used_mb() -> float:
        with open("/proc/self/smaps_rollup") as lines:
            return sum(int(line.split()[1]) for line in lines if line.startswith("Pss_Anon")) / 1024

    # Made-up texts and insults for the test.
    rng = np.random.default_rng(4)
    words = np.array(["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(2000)])
    rows = [(i, " ".join(rng.choice(words, 700)) + " blorfing" * (i % 2), i % 2) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    release_memory()
    before = used_mb()
    score_toxicity(docs, docs, docs.select("doc_id", "toxic"))
    assert used_mb() - before < 40


def test_dropping_toxic_texts_spares_long_clean_ones(spark, scratch):
    # Made-up texts and insults for the test.  Some toxic texts hold only a word that clean ones have too, long ones more often.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ta", "re", "mi", "so", "lu"]) for _ in range(3))
    rows = []
    for i in range(1500):
        words = [word() if rng.random() > 0.0005 else "dumbbell" for _ in range(rng.choice([20, 300]))]
        if i % 9 == 0:
            words[rng.randrange(len(words))] = "dumbbell" if rng.random() < 0.3 else "nitwitted"
        rows.append((i, " ".join(words), int(i % 9 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 900").select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs.where("doc_id >= 900"), scratch).collect()}
    assert np.mean([i not in kept for i, text, toxic in rows[900:] if not toxic and len(text) > 500]) < 0.06
    assert np.mean([i not in kept for i, _, toxic in rows[900:] if toxic]) > 0.8


def test_quality_tells_junk_from_text(spark, empty):
    docs = labelled(spark, lambda rng: "").withColumn("text", F.when(F.col("label") == 1, F.regexp_replace("text", " ", "## ")).otherwise(F.col("text")))
    labels = docs.where("doc_id < 180").selectExpr("doc_id", "1 - label quality")
    held = score_quality(docs, docs, labels).where("doc_id >= 180").collect()
    assert np.mean([r["good"] != bool(r["label"]) for r in held]) > 0.9
    alone = {r["doc_id"]: r["quality_score"] for r in score_quality(docs.repartition(9), docs, labels).collect()}
    assert all(alone[r["doc_id"]] == pytest.approx(r["quality_score"], abs=1e-5) for r in held)
    assert score_quality(empty, docs, labels).count() == 0


def test_languages_and_their_spans(spark, empty):
    english, greek = "the quick brown fox jumps over this lazy dog", "η γρήγορη αλεπού πηδάει πάνω από τον σκύλο"
    german = "der schnelle braune fuchs springt über den faulen hund"
    taught = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate([(english, "en"), (greek, "el"), (german, "de"), ("x", None)])], "doc_id long, text string, lang string")
    texts = [f"{english} {greek} {greek} {greek}", german, "12 !?", None, ""]
    got = [r for r in sorted(identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), taught).collect())]
    assert [r["lang_pred"] for r in got] == ["el", "de", "und", "und", "und"]
    assert [tuple(s) for s in got[0]["spans"]] == [(0, 9, "en"), (9, 24, "el")]
    assert identify_languages(empty, taught).count() == 0 and identify_languages(taught, empty).where("lang_pred = 'und'").count() == 4


def test_only_letters_make_a_language(spark):
    taught = spark.createDataFrame([(1, "the quick brown fox", "en"), (2, "ⵜⴰⵎⴰⵣⵉⵖⵜ ⵜⵓⵜⵍⴰⵢⵜ", "zgh"), (3, "日本語の文章", "ja")], "doc_id long, text string, lang string")
    texts = ["😀 🎉", "１２３", "٣٤٥", "。、「」", "× ÷ ½", "ⵜⵓⵜⵍⴰⵢⵜ", "文章。 😀", "the fox 😀 😀 😀"]
    got = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), taught).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["und"] * 5 + ["zgh", "ja", "en"]
    assert [r["score"] for r in got] == [0] * 5 + [1] * 3 and not any(r["spans"] for r in got[:5])
