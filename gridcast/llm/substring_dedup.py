"""Removes passages that an earlier document holds already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.storage import stored
from gridcast.llm.word_hashing import Words, hash_runs, hash_words, sliding_minimum, slices, split_words

# Shortest repeated passage in words, and the words of a seed in it.
PASSAGE_WORDS, SEED_WORDS = 13, 5


def _passages(words: Words, passage: int, hashed: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """For each window of ``passage`` words: its first word, its seed and, if ``hashed``, its own hash.

    A window's seed is the smallest hash of the short runs inside, so equal windows have equal seeds.
    """
    hashes = hash_words(words)
    seeds = sliding_minimum(hash_runs(hashes, SEED_WORDS), passage - SEED_WORDS + 1)
    inside = np.flatnonzero(np.arange(len(seeds)) + passage <= words.document_ends()[: len(seeds)])
    return inside, seeds[inside].view(np.int64), hash_runs(hashes, passage)[inside].view(np.int64) if hashed else None


def _document_of(words: Words, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, places, "right") - 1


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cuts every passage of ``passage_words`` or more words that also stands in a document with a smaller id.

    Returns the rows and columns of ``docs`` (``doc_id, text`` and others) with
    the shortened ``text``, ``n_words`` (words before) and ``n_removed``, which
    replace columns of those names.  What is kept stays as it was, white space
    included; ``n_chars``, if there, is set to the new length.  Passages are
    judged on the input.  A null text stays null with 0 words; rows with a null
    id and rows that repeat an id don't take from each other.

    Seeds, the winnowed anchors of each document, are joined across documents.
    All windows with a shared seed are then compared by their hashes, and those
    that an earlier document has too overlap to make up the repeated passages.
    Matches aren't extended pair by pair, which is quadratic for common passages.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                places, seed, _ = _passages(words, passage_words, False)
                doc = _document_of(words, places)
                new = np.ones(len(seed), bool)
                new[1:] = (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc[new])), pa.array(seed[new])], ["doc_id", "seed"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                places, seed, window = _passages(words, passage_words, True)
                doc = _document_of(words, places)
                bounds, shared = np.searchsorted(doc, np.arange(part.num_rows + 1)), np.zeros(len(seed), bool)
                for i, known in enumerate(part.column("seeds")):
                    own = slice(bounds[i], bounds[i + 1])
                    shared[own] = np.isin(seed[own], np.asarray(known.values))
                doc = doc[shared]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window[shared]), part.column("doc_id").take(pa.array(doc)), pa.array((places[shared] - words.bounds[doc]).astype(np.int32))],
                    ["window", "doc_id", "place"],
                )

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null and text is not null")
    found = texts.mapInArrow(seeds, "doc_id long, seed long")
    shared = stored(_in_several(found, "seed").select("seed"), "shared-seeds")
    by_doc = stored(found.join(shared, "seed", "left_semi").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")), "document-seeds")
    matches = stored(texts.join(by_doc, "doc_id").mapInArrow(windows, "window long, doc_id long, place int"), "matches")
    earliest = stored(_in_several(matches, "window"), "earliest")
    repeats = matches.join(earliest, "window").where("doc_id > first")
    covered = stored(repeats.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "repeats")  # at most a document's words

    added = ("n_words", "n_removed")
    kept = [c for c in docs.columns if c not in added]
    names = [f"c{i}" for i in range(len(kept))]
    text, chars = names[kept.index("text")], names[kept.index("n_chars")] if "n_chars" in kept else None
    rows = docs.select(*[docs[c].alias(n) for c, n in zip(kept, names, strict=True)])
    id_ = F.col(names[kept.index("doc_id")]).cast("long")
    joined = rows.join(covered, id_ == covered.doc_id, "left").drop("doc_id")
    schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.LongType()) for c in added)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text))
                gone = np.zeros(len(words.starts) + 1, np.int64)
                for i, places in enumerate(part.column("places")):
                    if places.is_valid:
                        first = np.asarray(places.values) + words.bounds[i]
                        np.add.at(gone, first, 1)
                        np.add.at(gone, first + passage_words, -1)
                gone = np.cumsum(gone[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
                texts = part.column(text).to_pylist()
                for i in np.flatnonzero(removed):
                    texts[i] = _without(texts[i].encode(), words, gone, i)
                new = {c: part.column(c) for c in names} | {text: pa.array(texts, part.column(text).type)}
                if chars:
                    lengths = [old if not n or t is None else len(t) for t, n, old in zip(texts, removed, part.column(chars).to_pylist(), strict=True)]
                    new[chars] = pa.array(lengths, part.column(chars).type)
                yield pa.RecordBatch.from_pydict(new | {"n_words": pa.array(np.diff(words.bounds)), "n_removed": pa.array(removed)})

    out = joined.select(*names, "places").mapInArrow(cut, schema)
    return out.select(*[F.col(n).alias(c) for c, n in zip(kept, names, strict=True)], *added)


def _in_several(found: DataFrame, key: str) -> DataFrame:
    """``key, first``: the keys that more than one document has, each with the smallest id."""
    return found.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(key, "first")


def _without(text: bytes, words: Words, gone: np.ndarray, i: int) -> str:
    """Text i without the words that are gone; each goes with the white space after it."""
    first, last = words.bounds[i], words.bounds[i + 1]
    lost = np.flatnonzero(np.diff(np.concatenate([[0], gone[first:last].astype(np.int8), [0]]))).reshape(-1, 2) + first
    start = words.offsets[i]
    out, at = [], 0
    for a, b in lost:
        out.append(text[at : words.starts[a] - start])
        at = words.starts[b] - start if b < last else words.ends[b - 1] - start
    return b"".join([*out, text[at:]]).decode()
