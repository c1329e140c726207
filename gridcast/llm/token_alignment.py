"""Which tokens of one vocabulary match which of another, in texts encoded by both."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.text_pieces import Remembered, blank_pieces, byte_level_characters, ranges
from gridcast.llm.token_counts import read_tokenizer
from gridcast.llm.word_hashing import slices, text_bytes

# Distinct pairs that a task gathers before it adds them up.
GATHERED_PAIRS = 1_000_000
# Texts are encoded in slices of about this many bytes; the larger, the oftener their pieces repeat.
ENCODED_BYTES = 1_000_000
# New pieces that are encoded as one text.
JOINED_PIECES = 200


def gallop(wanted: np.ndarray, values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted number the place of the first value that reaches it, at ``start`` or after.

    Both lists rise.  Steps double until they pass the number, then the last
    step is halved; all numbers are searched side by side.  The last value must
    reach every number.
    """
    below, reach, step = start - 1, np.minimum(start, len(values) - 1), 1
    while (short := values[reach] < wanted).any():
        step *= 2
        below = np.where(short, reach, below)
        reach = np.where(short, np.minimum(reach + step, len(values) - 1), reach)
    while (open_ := reach - below > 1).any():
        middle = (below + reach) // 2
        short = open_ & (values[middle] < wanted)
        below = np.where(short, middle, below)
        reach = np.where(open_ & ~short, middle, reach)
    return reach


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both rising lists of the numbers that they share; the shorter list is looked up in the longer.

    ``first_a`` has, for each entry of ``ends_b``, a place in ``ends_a`` that isn't past it; ``first_b`` the reverse.
    """
    if not len(ends_a) or not len(ends_b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if len(ends_a) > len(ends_b):
        b, a = common_ends(ends_b, ends_a, first_b, first_a)
        return a, b
    place = gallop(ends_a, ends_b, first_b)
    shared = np.flatnonzero(ends_b[place] == ends_a)
    return shared, place[shared]


class _Aligner:
    """Both vocabularies in a Python worker."""

    def __init__(self, tokenizer_json: str, sentencepiece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a = Tokenizer.from_str(tokenizer_json)
        a.encode_special_tokens = True  # their strings in a text are plain text
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        value = {character: byte for byte, character in byte_level_characters().items()}
        self._bytes_a = np.array([bytes(map(value.get, a.id_to_token(i))) for i in range(a.get_vocab_size(with_added_tokens=False))], object)
        self._length_a = np.array(list(map(len, self._bytes_a)))
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = np.array([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], object)
        self._blank = [self._b.piece_to_id("▁")]
        # What stands for a token in the text form of groups: inside its side of a group, and at the end of it.
        self._text_a, self._text_b = ([np.array([f"{i}{after}" for i in range(len(table))], object) for after in (",", last)]
                                      for table, last in ((self._bytes_a, "|"), (self._bytes_b, ";")))
        self.n_ids_b = len(self._bytes_b)
        # Ids of A and B as one number, which mostly fits 32 bits.
        self.pair_type = "<u4" if len(self._bytes_a) * self.n_ids_b < 2**32 else "<u8"
        self._a = a
        self._encode_a = Remembered(self._new_pieces)

    def _new_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """A's ids of each piece, as 32-bit numbers.

        Pieces are encoded many to a text, which saves most of the cost of a call: a
        piece begins with a blank, where the text is cut again unless white space stands before it.
        """
        joined = [i for i, p in enumerate(pieces) if not p.decode()[-1].isspace()]
        groups = [joined[i : i + JOINED_PIECES] for i in range(0, len(joined), JOINED_PIECES)]
        groups += [[i] for i in set(range(len(pieces))).difference(joined)]
        out = [b""] * len(pieces)
        texts = [b"".join([pieces[i] for i in group]).decode() for group in groups]
        for group, encoding in zip(groups, self._a.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            cuts = 4 * np.searchsorted(np.cumsum(self._length_a[ids]), np.cumsum([len(pieces[i]) for i in group]), "left") + 4
            ids, start = ids.tobytes(), 0
            for i, cut in zip(group, cuts.tolist(), strict=True):
                out[i], start = ids[start:cut], cut
        return out

    def _tokens(self, pieces: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B: the ids of all pieces in a row, and how many each piece has; none where bytes get lost."""
        encoded = self._encode_a(pieces)
        a = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64), np.array(list(map(len, encoded)), np.int64) // 4
        # The library puts a blank before what it encodes, so the piece's own first blank is left out.
        encoded = self._b.encode([p[1:].decode() for p in pieces.to_pylist()], num_threads=1)
        encoded = [ids or self._blank for ids in encoded]
        n = np.array(list(map(len, encoded)), np.int64)
        b = np.fromiter(chain.from_iterable(encoded), np.int64, int(n.sum())), n
        whole = b"".join(pieces.to_pylist())
        lost = np.zeros(len(pieces), bool)
        for (ids, n), table in ((a, self._bytes_a), (b, self._bytes_b)):
            if b"".join(table[ids].tolist()) != whole:
                ends = np.cumsum(n)
                lost |= [b"".join(table[ids[e - k : e]].tolist()) != p for e, k, p in zip(ends.tolist(), n.tolist(), pieces.to_pylist(), strict=True)]
        return [(ids[np.repeat(~lost, n)], np.where(lost, 0, n)) for ids, n in (a, b)]

    def align(self, texts: pa.Array, keep: Callable[[str], str]) -> dict[str, pa.Array]:
        """Token counts, groups and links of each text, as in :func:`align_tokens`."""
        texts = texts.fill_null("").cast(pa.large_string())
        led = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        pieces = blank_pieces(*text_bytes(led))
        (ids_a, n_a), (ids_b, n_b) = self._tokens(pieces.distinct)

        of_a, of_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        ends_a, ends_b = (np.cumsum(np.array(list(map(len, table)), np.int64)[ids]) for table, ids in ((self._bytes_a, ids_a), (self._bytes_b, ids_b)))
        last_a, last_b = common_ends(ends_a, ends_b, first_a[of_b], first_b[of_a])
        n_links = np.bincount(of_a[last_a], minlength=len(n_a))

        # Each group's tokens of A stand before those of B, so a token's place is its rank and the ranks before it.
        ends = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        ends[0][last_a], ends[1][last_b] = True, True
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        parts = np.empty(len(ids_a) + len(ids_b), object)
        parts[np.arange(len(ids_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = np.where(ends[0], self._text_a[1][ids_a], self._text_a[0][ids_a])
        parts[np.arange(len(ids_b)) + np.repeat(np.cumsum(size_a), size_b)] = np.where(ends[1], self._text_b[1][ids_b], self._text_b[0][ids_b])
        parts = parts.tolist()
        cuts = np.concatenate([[0], np.cumsum(list(map(len, parts)))]).astype(np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        whole = "".join(parts)
        texts_of = [whole[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

        which, bounds = pieces.which, pieces.bounds
        lost = np.diff(np.concatenate([[0], np.cumsum((n_a == 0)[which])])[bounds]) > 0
        which = which[np.repeat(~lost, np.diff(bounds))]
        bounds = np.concatenate([[0], np.cumsum(np.where(lost, 0, np.diff(bounds)))])
        sums = [np.diff(np.concatenate([[0], np.cumsum(n[which])])[bounds]) for n in (n_a, n_b, n_links)]
        pairs = (ids_a[last_a] * self.n_ids_b + ids_b[last_b]).astype(self.pair_type)
        links = pairs[ranges((np.cumsum(n_links) - n_links)[which], n_links[which])]
        offsets = np.concatenate([[0], np.cumsum(sums[2])]).astype("<i4") * links.itemsize
        which = which.tolist()
        groups = [keep("".join(map(texts_of.__getitem__, which[i:j]))[:-1]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return {
            **{name: pa.array(n, pa.int64()) for name, n in zip(("n_a", "n_b", "n_groups"), sums, strict=True)},
            "groups": pa.array(groups, pa.string()),
            "links": pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(links)]),
        }


_aligners: dict[int, _Aligner] = {}


def _aligner(vocabularies: tuple[str, bytes]) -> _Aligner:
    """The aligner of this Python worker, kept from task to task."""
    key = hash(vocabularies)
    if key not in _aligners:
        _aligners[key] = _Aligner(*vocabularies)
    return _aligners[key]


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, and where each row's begin and end."""
    lengths = np.asarray(pc.binary_length(column), np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.concatenate([[0], np.cumsum(lengths)]) // np.dtype(kind).itemsize


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, np.concatenate(counts))
    return distinct, total


def count_pairs(links: DataFrame, kind: str) -> DataFrame:
    """How often each number occurs in the binary column of ``links``: ``pair, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            distinct, times = np.unique(_numbers(batch.column(0), kind)[0], return_counts=True)
            keys.append(distinct.astype(np.int64))
            counts.append(times)
            if sum(map(len, keys)) > GATHERED_PAIRS:
                keys, counts = ([c] for c in _added_up(keys, counts))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _added_up(keys, counts)], ["pair", "n"])

    return links.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, tokenizer_file: str, sentencepiece_file: str, keep: Callable[[str], str] = str) -> DataFrame:
    """Encodes each text of ``docs`` (``doc_id, text``) with vocabularies A and B and matches their tokens.

    A is a byte-level vocabulary of the tokenizers library, which gets a blank
    and the text, and B a sentence-piece model, which puts that blank there
    itself.  Where a token of A and one of B end at the same byte, the text is
    cut into groups and these two tokens are linked, so there is one link for each group.

    Returns for each row ``doc_id, n_a, n_b`` (tokens), ``n_groups, groups,
    n_best, count_sum``.  ``groups`` reads ``a1,a2|b1;a3|b2,b3`` in token ids;
    where that is too long to carry along, ``keep`` says what to make of it.  A
    pair's count is how often it is linked in all texts: ``n_best`` are the links
    whose pair has the highest count of B's id (ties included), and ``count_sum``
    adds up the counts of all links.

    Null and empty texts, and texts that one of the vocabularies doesn't give
    back byte for byte, have no tokens.  Repeated rows and null ids are treated
    like any row.  The table of pairs goes to every worker: linked tokens end
    together, so one is the end of the other, and vocabularies have at most as many
    such pairs as bytes in their tokens, however large the corpus.
    """
    sc = docs.sparkSession.sparkContext
    with open(sentencepiece_file, "rb") as file:
        files = read_tokenizer(tokenizer_file), file.read()
    vocabularies, aligner = sc.broadcast(files), _Aligner(*files)
    kind, n_ids_b = aligner.pair_type, aligner.n_ids_b

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=ENCODED_BYTES):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **_aligner(vocabularies.value).align(part.column("text"), keep)})

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
    aligned = stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(align, schema), "aligned-tokens")
    table = count_pairs(aligned.select("links"), kind).toArrow().sort_by("pair")
    pairs, counts = (np.asarray(table.column(name).combine_chunks(), np.int64) for name in ("pair", "n"))
    highest = np.zeros(n_ids_b, np.int64)
    np.maximum.at(highest, pairs % n_ids_b, counts)
    known = sc.broadcast((pairs.astype(kind), counts, counts == highest[pairs % n_ids_b]))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def usual(links: pa.Array) -> pa.Array:
        pairs, counts, best = known.value
        found, bounds = _numbers(links, kind)
        place = np.searchsorted(pairs, found)
        sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(v[place], dtype=np.int64)])[bounds])) for v in (best, counts)]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return aligned.withColumn("usual", usual("links")).select("doc_id", "n_a", "n_b", "n_groups", "groups", "usual.n_best", "usual.count_sum")
