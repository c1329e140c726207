"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.cutting_stock import cut_patterns, length_classes
from gridcast.llm.storage import stored
from gridcast.llm.text_pieces import Remembered, byte_level_characters, caseless_pieces, ranges
from gridcast.llm.token_counts import read_tokenizer
from gridcast.llm.word_hashing import slices, text_bytes

# Pieces of one length class are numbered in groups of about this many.
RANKED_TOGETHER = 1000
# Texts are encoded in slices of about this many bytes; the larger, the oftener their pieces repeat.
ENCODED_BYTES = 4_000_000
# Lower-case words of a to z and ß to ÿ in UTF-8.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def _piece_encoder(tokenizer_json: str) -> Remembered:
    """Encodes pieces with a vocabulary that lower-cases and drops white space; ids as little-endian 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, characters = tokenizer.model, byte_level_characters()

    def encode(pieces: list[bytes]) -> list[bytes]:
        # Normalizing and pre-tokenizing leave plain lower-case words as they are: the model alone gives their tokens.
        plain = [_PLAIN.fullmatch(p) is not None for p in pieces]
        others = iter(tokenizer.encode_batch_fast([p.decode() for p, simple in zip(pieces, plain, strict=True) if not simple], add_special_tokens=False))
        ids = ([token.id for token in model.tokenize(p.decode("latin-1").translate(characters))] if simple else next(others).ids for p, simple in zip(pieces, plain, strict=True))
        return [struct.pack(f"<{len(each)}I", *each) for each in ids]

    return Remembered(encode)


_encoders: dict[int, Remembered] = {}


def token_ids(column: pa.Array, encoder: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's begin and end."""
    pieces = caseless_pieces(*text_bytes(column))
    encoded = encoder(pieces.distinct)
    lengths = np.array(list(map(len, encoded)), np.int64) // 4
    of_piece = lengths[pieces.which]
    ids = np.frombuffer(b"".join(encoded), "<u4")[ranges((np.cumsum(lengths) - lengths)[pieces.which], of_piece)]
    return ids, np.concatenate([[0], np.cumsum(of_piece)])[pieces.bounds]


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenizes documents and cuts those longer than ``capacity``: full pieces first, then the rest.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, size_class``, the
    class being an index into ``length_classes(capacity)``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    classes = length_classes(capacity)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, end = hash(vocabulary.value), struct.pack("<I", end_id)
        if key not in _encoders:
            _encoders[key] = _piece_encoder(vocabulary.value)
        for batch in batches:
            for part in slices(batch, max_bytes=ENCODED_BYTES):
                rows = []
                ids, bounds = token_ids(part.column("text"), _encoders[key])
                for doc_id, first, last in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    text, total = ids[first:last].tobytes() + end, last - first + 1
                    for start in range(0, total, capacity):
                        length = min(capacity, total - start)
                        rows.append((doc_id, start, length, zlib.crc32(text[4 * start : 4 * (start + length)]), total))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                size_class = pa.array(np.searchsorted(classes, np.asarray(columns[2])), pa.int32())
                yield pa.RecordBatch.from_arrays([*columns, size_class], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, schema)


def _ranked(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Adds ``place``: the pieces numbered from 0, class after class.

    A class is split into groups by hash, so that a length that many documents
    share is numbered by many tasks.
    """
    groups = F.array(*[F.lit(int(n) // RANKED_TOGETHER + 1) for n in counts])
    split = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), groups[F.col("size_class")])
    pieces = pieces.withColumn("split", split)
    sizes = pieces.groupBy("size_class", "split").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size_class").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    first = F.array(*[F.lit(int(n)) for n in np.cumsum(counts) - counts])[F.col("size_class")]
    starts = sizes.select("size_class", "split", (first + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("first"))
    within = Window.partitionBy("size_class", "split").orderBy("doc_id", "start", "ids_crc32")
    return pieces.withColumn("n", F.row_number().over(within)).join(starts, ["size_class", "split"]).withColumn("place", F.col("first") + F.col("n") - 1)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Packs all documents (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    A document's tokens are its ids and then ``end_id``; a null or empty text
    has only that.  Returns a row for each piece of a document: ``doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset`` (all long).
    Only documents longer than a sequence are cut.  Which pieces share a
    sequence follows from cutting-stock patterns over the histogram of piece
    lengths.  Repeated rows and null ids are packed like any row.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, end_id, capacity), "pieces")
    classes = length_classes(capacity)
    counts = np.zeros(len(classes), np.int64)
    for row in pieces.groupBy("size_class").count().collect():  # at most one row for each length class
        counts[row["size_class"]] = row["count"]

    # Pattern by pattern, each class gives its next pieces; a run is what one pattern takes of one class.
    taken, sequence, runs = np.cumsum(counts) - counts, 0, []
    for pattern in cut_patterns(classes, counts, capacity):
        for i in np.flatnonzero(pattern.copies):
            runs.append((taken[i], pattern.copies[i], sequence))
            taken[i] += pattern.copies[i] * pattern.times
        sequence += pattern.times
    run_start, run_copies, run_sequence = np.array(sorted(runs), np.int64).reshape(-1, 3).T

    @F.pandas_udf("long")
    def sequence_of(place: pd.Series) -> pd.Series:
        run = np.searchsorted(run_start, place.to_numpy(), "right") - 1
        return pd.Series(run_sequence[run] + (place.to_numpy() - run_start[run]) // run_copies[run])

    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = _ranked(pieces, counts).withColumn("sequence_id", sequence_of("place"))
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset)
