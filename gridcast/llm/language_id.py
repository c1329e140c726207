"""Languages of whole texts, word by word: scripts, n-gram scores and a Viterbi path."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.byte_grams import BUCKET_BITS, word_grams
from gridcast.llm.training_sample import labelled_sample
from gridcast.llm.word_hashing import Words, slices, split_words

UNKNOWN = "und"
# What a change of language costs, in units of log probability; a lone foreign word stays in the language around it.
SWITCH_PENALTY = 8.0
# Log probability taken from a language for a word in a script that it hardly uses.
WRONG_SCRIPT = -20.0
# First code point of each script range, which narrows the languages of a word: ASCII, Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, Indic and South-East Asian, Georgian, others, letter-like symbols, Glagolitic to Tifinagh, Kana and CJK,
# Hangul, others.
_RANGES = (0x0, 0xC0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x10A0, 0x1100, 0x2000, 0x2C00, 0x2E80, 0xAC00, 0xD7B0)
# Whether each code point is a letter: Unicode's categories Lu, Ll, Lt, Lm and Lo.
_LETTER = np.array([unicodedata.category(chr(code))[0] == "L" for code in range(sys.maxunicode + 1)])
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[:128] = _LETTER[:128]


def word_scripts(words: Words) -> np.ndarray:
    """Script of each word by its last letter outside ASCII, else 0 for ASCII letters, -1 without letters."""
    data = words.data.astype(np.int32)
    padded = np.concatenate([data, np.zeros(3, np.int32)])
    lead = np.flatnonzero(data >= 0xC0)
    a, b, c, d = (padded[lead + i] for i in range(4))
    two, three = ((a & 31) << 6) | (b & 63), ((a & 15) << 12) | ((b & 63) << 6) | (c & 63)
    code = np.where(a < 0xE0, two, np.where(a < 0xF0, three, ((a & 7) << 18) | ((b & 63) << 12) | ((c & 63) << 6) | (d & 63)))
    script = np.searchsorted(_RANGES, code, "right") - 1
    letter = _LETTER.take(code, mode="clip")
    out = np.full(len(words.starts), -1)
    counts = np.concatenate([[0], np.cumsum(_ASCII_LETTER[words.data])])
    out[counts[words.ends] > counts[words.starts]] = 0
    out[np.searchsorted(words.starts, lead[letter], "right") - 1] = np.maximum(script[letter], 1)
    return out


@dataclass
class LanguageModel:
    """For each language, the log probability of every n-gram bucket and the scripts it is written in."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words, scripts: np.ndarray) -> np.ndarray:
        """One row for each word, one column for each language; 0 for words without letters."""
        grams = word_grams(words)
        out = np.empty((len(words.starts), len(self.languages)), np.float32)
        for i, logs in enumerate(self.table):
            total = np.zeros(len(words.data) + 1)
            for bucket, valid in grams:
                total[1:] += logs[bucket] * valid
            total = np.cumsum(total)
            out[:, i] = total[words.ends] - total[words.starts]
        fits = self.scripts[:, np.maximum(scripts, 0)].T
        out += np.where(fits | ~fits.any(1, keepdims=True), 0, WRONG_SCRIPT)
        out[scripts < 0] = 0
        return out


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the best path through each text, all texts of a slice side by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, sizes = bounds[order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts longer than each step
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    came_from = np.empty(scores.shape, np.uint16)
    states = np.arange(scores.shape[1], dtype=np.uint16)
    for t in range(steps):
        n = active[t]
        here, now = total[:n], first[:n] + t
        top = here.argmax(1)
        other = here[np.arange(n), top][:, None] - penalty
        came_from[now] = np.where(here >= other, states, top[:, None])
        np.maximum(here, other, out=here)
        here += scores[now]
    path, state = np.zeros(len(scores), np.uint16), total.argmax(1).astype(np.uint16)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        now = first[:n] + t
        path[now] = state[:n]
        state[:n] = came_from[now, state[:n]]
    return path


def fit_language_model(texts: pa.Array, languages: np.ndarray) -> LanguageModel:
    """Counts n-grams and scripts of each language's texts."""
    names = sorted(set(languages))
    counts, scripts = np.full((len(names), 2**BUCKET_BITS), 0.5), np.zeros((len(names), len(_RANGES)))
    for i, name in enumerate(names):
        for part in slices(pa.record_batch({"text": texts.filter(pa.array(languages == name))})):
            words = split_words(part.column("text"), lower=True)
            used = word_scripts(words)
            scripts[i] += np.bincount(used[used >= 0], minlength=len(_RANGES))
            for bucket, valid in word_grams(words):
                counts[i] += np.bincount(bucket[valid], minlength=2**BUCKET_BITS)
    logs = np.log(counts / counts.sum(1, keepdims=True))
    share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(names, (logs - logs.mean(0)).astype(np.float32), share >= 0.001)


def identify_languages(docs: DataFrame, labelled_docs: DataFrame, per_language: int = 1000, most_languages: int = 200, most_texts: int = 20_000) -> DataFrame:
    """Labels the spans of each text with the languages that ``labelled_docs`` (``doc_id, text, lang``) teaches.

    Returns for each row of ``docs`` (``doc_id, text``): ``doc_id, lang_pred,
    score, spans``.  Each span has ``first_word``, ``n_words`` and ``lang``;
    together they cover the text.  ``lang_pred`` is the language of most of
    the text's letters-bearing words and ``score`` their share.  Texts that are
    null or have no letter, and all texts if nothing is taught, are ``und``
    with score 0 and no spans.

    The model learns the ``most_languages`` languages with the most texts, so rare
    mistyped tags don't enlarge it, from up to ``per_language`` texts of each and
    about ``most_texts`` in all.  These bounds concern only the learning: every text is labelled.
    """
    taught = labelled_docs.where("lang is not null and text is not null")
    sizes = taught.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    names = sorted(row["lang"] for row in sizes.collect())
    per_language = min(per_language, -(-most_texts // max(len(names), 1)))
    sample = labelled_sample(taught, taught.selectExpr("doc_id", "lang label"), names, per_language)
    fitted = fit_language_model(sample.column("text").combine_chunks(), np.array(sample.column("label").to_pylist())) if sample.num_rows else None
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(model.value.languages if model.value else [], pa.string())
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True)
                scripts, n = word_scripts(words), part.num_rows
                text = np.repeat(np.arange(n), np.diff(words.bounds))
                lettered = np.bincount(text[scripts >= 0], minlength=n)
                known = (lettered > 0) & (len(languages) > 0)
                share, top, path = np.zeros(n), np.zeros(n, np.int64), np.zeros(len(text), np.uint16)
                if len(languages):
                    path = best_paths(model.value.word_scores(words, scripts), words.bounds, SWITCH_PENALTY)
                    votes = np.bincount(text[scripts >= 0] * len(languages) + path[scripts >= 0], minlength=n * len(languages)).reshape(n, -1)
                    top, share = votes.argmax(1), votes.max(1) / np.maximum(lettered, 1)
                begins = np.ones(len(text), bool)
                begins[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
                begins = np.flatnonzero(begins & known[text])
                ends = np.minimum(np.append(begins[1:], len(text)), words.bounds[text[begins] + 1])
                spans = pa.StructArray.from_arrays(
                    [pa.array((begins - words.bounds[text[begins]]).astype(np.int32)), pa.array((ends - begins).astype(np.int32)), languages.take(pa.array(path[begins]))],
                    ["first_word", "n_words", "lang"],
                )
                offsets = pa.array(np.searchsorted(text[begins], np.arange(n + 1)).astype(np.int32))
                predicted = languages.take(pa.array(top, mask=~known)).fill_null(UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), predicted, pa.array(np.where(known, share, 0.0)), pa.ListArray.from_arrays(offsets, spans)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    schema = "doc_id long, lang_pred string, score double, spans array<struct<first_word: int, n_words: int, lang: string>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(label, schema)
