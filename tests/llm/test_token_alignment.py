"""Token alignment against a plain version that encodes whole texts and walks through both token lists."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridcast.llm import queries
from gridcast.llm.packing import pack_documents
from gridcast.llm.text_pieces import byte_level_characters
from gridcast.llm.token_alignment import common_ends, align_tokens

BYTE_LEVEL, SENTENCE_PIECE, CASELESS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
PARTS = ["a", "the", "The", "'s", "'LL", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "é", "É", "日本", "ñ", "42", "$", ",", ".", "!",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<s>", "▁", "\x00", "😀", "ß", "J̌", "İ", "don't", "-", "\r\n", "Ж", "ΑΣ", "ö"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    return [None, "", " ", "  ", "▁", "same text", "same text", "long " * 30_000, *made]


def aligned(text, a, b, value):
    """(groups, links, tokens of A, tokens of B) of one text."""
    if not text:
        return [], [], 0, 0
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], 0, 0
    groups, links, i, j, y, end_a, end_b = [], [], 0, 0, 0, 0, 0
    for x, token in enumerate(bytes_a, 1):
        end_a += len(token)
        while end_b < end_a:
            end_b += len(bytes_b[y])
            y += 1
        if end_a == end_b:
            groups.append((ids_a[i:x], ids_b[j:y]))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
    return groups, links, len(ids_a), len(ids_b)


def test_alignment_is_that_of_whole_texts(spark, texts, scratch):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=SENTENCE_PIECE)
    a.encode_special_tokens = True
    value = {character: byte for byte, character in byte_level_characters().items()}
    expected = {i: aligned(t, a, b, value) for i, t in enumerate(texts)}
    counts = Counter(link for _, links, _, _ in expected.values() for link in links)
    best = defaultdict(int)
    for (_, of_b), n in counts.items():
        best[of_b] = max(best[of_b], n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids_a string").repartition(4)
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.aligned_tokens(spark, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups, links, n_a, n_b = expected[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(groups), len(links))
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)


def test_groups_are_written_in_ids(spark):
    row = align_tokens(spark.createDataFrame([(1, "unbelievable words")], "doc_id long, text string"), BYTE_LEVEL, SENTENCE_PIECE).first()
    groups = [[side.split(",") for side in group.split("|")] for group in row["groups"].split(";")]
    assert (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups)) == (row["n_a"], row["n_b"], row["n_best"])


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, SENTENCE_PIECE).count() == 0


def test_common_ends_of_lists_of_any_density():
    rng = np.random.default_rng(0)
    for share_a, share_b in ((0.5, 0.5), (0.01, 0.9), (0.9, 0.01), (1.0, 0.002)):
        a, b = (np.append(np.flatnonzero(rng.random(5000) < s), 5000) for s in (share_a, share_b))
        i, j = common_ends(a, b, np.zeros(len(b), int), np.zeros(len(a), int))
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_packed_ids_are_those_of_the_library(spark, texts):
    tokenizer = Tokenizer.from_file(CASELESS)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    totals = {r["doc_id"]: r for r in pack_documents(docs, CASELESS).where("start = 0 and length = doc_tokens").collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        if len(ids) <= 2048:
            assert (totals[i]["doc_tokens"], totals[i]["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
