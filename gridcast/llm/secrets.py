"""Secrets in texts: credentials that fixed rules find, and others that a tagger learned from them finds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.tagging import ChainModel, best_tags, fit_chains
from gridcast.llm.word_hashing import mix, slices, text_bytes

# What the rules find, in the order in which spans that begin together are listed; the tagger's own finds come last.
RULES = ("assign", "access", "hex")
TAGGED = "tagged"
_ASSIGN = re.compile(rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
# The last letters of the names that an assignment begins with.
_LAST_LETTERS = list(b"dDtTnNyY")
SHORTEST_ASSIGNED, SHORTEST_ACCESS, SHORTEST_HEX = 8, 16, 32

OUTSIDE, BEGIN, INSIDE = range(3)
# Tokens in one training chain.
CHAIN = 64
# Shapes of which the rules mark this share or more say nothing where they are unmarked.
UNSURE_SHARE = 0.1
_LOWER, _UPPER, _DIGIT, _SYMBOL, _OTHER = 1, 2, 4, 8, 16
_KIND = np.zeros(256, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58] = _LOWER, _UPPER, _DIGIT
_KIND[list(b"+/_-")] = _SYMBOL
_KIND[128:] = _OTHER
_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
# What may stand before a token, as far as it tells something: 0 is a blank or nothing.
_GAP = np.full(256, 5, np.uint8)
_GAP[[9, 10, 11, 12, 13, 32]] = 0
_GAP[list(b"=")], _GAP[list(b":")], _GAP[list(b"\"'`")], _GAP[list(b".")] = 1, 2, 3, 4
_WORD_BUCKETS = 1024
# Numbers of values of each feature: shape, alternation, gap before and after, word before, kind of text.
_SIZES = (32 * 16, 16 * 16, 64, 64, _WORD_BUCKETS, 16 * 8)
_FIRST = np.cumsum((0, *_SIZES))


def rule_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, secret_start)`` in bytes of all rule matches, by start and then kind."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _HEX[data], [False]]).astype(np.int8)))
    runs = edges.reshape(-1, 2)
    found = []
    # Runs are cut where a text ends; only long runs can matter.
    for start, end in runs[np.diff(runs, axis=1)[:, 0] >= SHORTEST_HEX].tolist():
        cuts = [start, *offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end, "left")].tolist(), end]
        found += [(a, 2, b, a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a >= SHORTEST_HEX]

    # Only texts with a sign of assignment after the last letter of a name, blanks and a quote aside, are searched.
    signs = np.flatnonzero((data == 61) | (data == 58))
    solid = np.flatnonzero(data != 32)
    before = np.searchsorted(solid, signs) - 1
    last = data[solid[np.maximum(before, 0)]]
    quoted = (last == 34) | (last == 39)
    last = np.where(quoted, data[np.maximum(solid[np.maximum(before, 0)] - 1, 0)], last)
    texts = np.unique(np.searchsorted(offsets, signs[np.isin(last, _LAST_LETTERS)], "right") - 1)
    whole = data.tobytes()
    for i in texts.tolist():
        start = int(offsets[i])
        for m in _ASSIGN.finditer(whole[start : offsets[i + 1]]):
            if m.end(1) - m.start(1) >= SHORTEST_ASSIGNED:
                found.append((start + m.start(), 0, start + m.end(), start + m.start(1)))
    keys = [m.start() for m in re.finditer(b"AKIA", whole)]
    for i in np.unique(np.searchsorted(offsets, keys, "right") - 1).tolist():
        start = int(offsets[i])
        for m in _ACCESS.finditer(whole[start : offsets[i + 1]]):
            if m.end() - m.start() >= SHORTEST_ACCESS:
                found.append((start + m.start(), 1, start + m.end(), start + m.start()))
    return sorted(found)


class Tokens:
    """Tokens of a slice of texts: runs of letters, digits and the symbols that credentials hold."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        kind = _KIND[data]
        inside = kind > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = offsets[:-1][np.diff(offsets) > 0]
        begins[cut] = inside[cut]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self._data, self._kind, self._offsets = data, kind, offsets

    def features(self) -> np.ndarray:
        """Six features for each token, as indices into one table of weights."""
        starts, ends, kind, n = self.starts, self.ends, self._kind, len(self.starts)
        if not n:
            return np.zeros((0, len(_SIZES)), np.int64)
        lengths = ends - starts
        held = np.bitwise_or.reduceat(kind, starts)  # gaps are 0
        size = np.minimum(np.log2(lengths) * 2, 15).astype(np.int64)
        change = np.zeros(len(kind) + 1, np.int32)
        change[1:-1] = np.cumsum((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0))
        change[-1] = change[-2]
        changes = np.minimum(change[ends - 1 + (ends - 1 > starts)] - change[starts], 15)
        changes = np.maximum(changes, 0)
        gap = _GAP[self._data]
        first = np.zeros(n, bool)
        first[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        near = np.where(first | (starts == 0), 0, gap[np.maximum(starts - 1, 0)]).astype(np.int64)
        beyond = np.where(first | (starts < 2), 0, gap[np.maximum(starts - 2, 0)]).astype(np.int64)
        after = np.where(ends < len(gap), gap[np.minimum(ends, len(gap) - 1)], 0).astype(np.int64)
        # The word before, by its first and last letters and its length, in lower case.
        letters = (self._data | 32).astype(np.uint64)
        word = letters[starts] | letters[ends - 1] << np.uint64(8) | letters[np.minimum(starts + 1, ends - 1)] << np.uint64(16) | np.minimum(lengths, 255).astype(np.uint64) << np.uint64(24)
        word = (mix(word) % np.uint64(_WORD_BUCKETS)).astype(np.int64)
        before = np.where(first, 0, np.concatenate([[0], word[:-1]]))
        # Texts with many digits or symbols are tables or code rather than prose.
        odd = np.concatenate([[0], np.cumsum((held & (_DIGIT | _SYMBOL)) > 0)])
        share = np.diff(odd[self.bounds]) / np.maximum(np.diff(self.bounds), 1)
        text = np.repeat(np.minimum(share * 16, 7).astype(np.int64), np.diff(self.bounds))
        values = (held.astype(np.int64) * 16 + size, changes.astype(np.int64) * 16 + size, near * 8 + beyond, near * 8 + after, before, text * 16 + size)
        return np.stack([v + f for v, f in zip(values, _FIRST, strict=False)], 1)

    def tags(self, secrets: list[tuple[int, int]]) -> np.ndarray:
        """BEGIN for the first token in each stretch of bytes, INSIDE for the others in it."""
        out = np.zeros(len(self.starts), np.int64)
        for start, end in secrets:
            i, j = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.starts, end, "left")
            out[i:j] = INSIDE
            out[i : i + 1][: j - i] = BEGIN
        return out


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _training_chains(docs: DataFrame, per_kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags around up to ``per_kind`` secrets of the rules, and in as many places without one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                tokens = Tokens(data, offsets)
                if len(tokens.starts) < CHAIN:
                    continue
                secrets = _merged([(secret, end) for _, _, end, secret in rule_spans(data, offsets)])
                tags, features = tokens.tags(secrets), tokens.features()
                # Chains may run from one text into the next, which does no harm in training.
                centres = np.searchsorted(tokens.ends, [s for s, _ in secrets], "right")
                even = np.arange(0, len(tags), max(len(tags) // 32, CHAIN))
                firsts = np.clip(np.concatenate([centres - CHAIN // 2, even]), 0, len(tags) - CHAIN).astype(np.int64)
                rows = firsts[:, None] + np.arange(CHAIN)
                order = mix(firsts.astype(np.uint64) ^ mix(np.full(len(firsts), len(data), np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tags[rows].any(1)), pa.array(order), pa.array(features[rows].reshape(len(rows), -1).tolist(), pa.list_(pa.int32())),
                     pa.array(tags[rows].tolist(), pa.list_(pa.int32()))],
                    ["secret", "place", "features", "tags"],
                )

    chains = stored(docs.select("text").mapInArrow(cut, "secret boolean, place long, features array<int>, tags array<int>"), "secret-chains")
    picked = [chains.where(F.col("secret") == kind).orderBy("place", "features", "tags").limit(per_kind).toArrow() for kind in (True, False)]
    both = pa.concat_tables(picked)
    features, tags = (np.array(both.column(name).to_pylist(), np.int64) for name in ("features", "tags"))
    return features.reshape(len(tags), CHAIN, len(_SIZES)), tags.reshape(-1, CHAIN)


def fit_tagger(docs: DataFrame, per_kind: int = 1000) -> ChainModel | None:
    """Learns how secrets look from those that the rules find in ``docs``; None if they find none.

    A token that no rule marks isn't proof of the opposite where the rules do
    mark many of its shape: it may be a secret that they miss.  Chains with such
    tokens are left out.
    """
    features, tags = _training_chains(docs, per_kind)
    if not tags.any():
        return None
    shapes, marked = features[..., 0], tags > 0
    share = np.bincount(shapes[marked], minlength=_SIZES[0]) / np.maximum(np.bincount(shapes.ravel(), minlength=_SIZES[0]), 1)
    unsure = ((share[shapes] >= UNSURE_SHARE) & ~marked).any(1)
    return fit_chains(features[~unsure], tags[~unsure], int(_FIRST[-1]), 3)


def find_secrets(docs: DataFrame, per_kind: int = 1000) -> DataFrame:
    """Finds secrets in each text of ``docs`` (``doc_id, text``): ``doc_id, secrets``.

    Each secret has ``kind, start, end`` in code points, the end exclusive, and
    they are listed by start.  Three kinds follow rules: ``assign`` is a name
    such as "password", a sign and a value of 8 or more characters, ``access``
    a cloud access key id, ``hex`` 32 or more hexadecimal digits.  ``tagged``
    ones come from a conditional random field that knows the tokens' shapes,
    their neighbours and the text's kind, learned from up to ``per_kind``
    places where the rules find a secret and as many where they don't; those
    that overlap a rule's are left out.  Null and empty texts have none.
    Repeated rows and null ids are treated like any row.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs, per_kind))
    kinds = pa.array([*RULES, TAGGED])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                spans = [(start, kind, end) for start, kind, end, _ in rule_spans(data, offsets)]
                if tagger.value:
                    spans = sorted(spans + _tagged(tagger.value, data, offsets, _merged([(s, e) for s, _, e in spans])))
                start, kind, end = np.array(spans, np.int64).reshape(-1, 3).T
                text = np.searchsorted(offsets, start, "right") - 1
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                found = pa.StructArray.from_arrays(
                    [kinds.take(pa.array(kind)), *[pa.array(points[place] - points[offsets[text]]) for place in (start, end)]], ["kind", "start", "end"]
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, schema)


def _tagged(model: ChainModel, data: np.ndarray, offsets: np.ndarray, known: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans that the tagger finds outside the known ones."""
    tokens = Tokens(data, offsets)
    tags = best_tags(model, model.scores(tokens.features()), tokens.bounds)
    hit = np.flatnonzero(tags)
    if not len(hit):
        return []
    text = np.searchsorted(tokens.bounds, hit, "right")
    begins = (tags[hit] == BEGIN) | np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(text) != 0)])
    first = np.flatnonzero(begins)
    starts, ends = tokens.starts[hit[first]], tokens.ends[hit[np.append(first[1:], len(hit)) - 1]]
    known_starts, known_ends = np.array(known, np.int64).reshape(-1, 2).T
    free = np.searchsorted(known_ends, starts, "right") == np.searchsorted(known_starts, ends, "left")
    return [(s, len(RULES), e) for s, e in zip(starts[free].tolist(), ends[free].tolist(), strict=True)]
