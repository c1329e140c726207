"""Distinct pieces of many texts, so that a tokenizer sees each of them once.

A piece is a stretch of a text between two places where the tokenizer always
cuts, so the tokens of a text are those of its pieces.  Natural text repeats
its pieces: finding the distinct ones costs far less than encoding, or even
looking up, every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# What a worker remembers of pieces is dropped once it takes about this many bytes.
REMEMBERED_BYTES = 40_000_000
# Bytes that a remembered piece takes besides its own: two bytes objects and its place in a dictionary.
_ENTRY_BYTES = 160

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b",.!?;:)#$%&*")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Pieces:
    """Text i has the pieces ``which[bounds[i]:bounds[i + 1]]``, each an index into ``distinct``."""

    distinct: pa.Array
    which: np.ndarray
    bounds: np.ndarray


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges ``starts[i]`` to ``starts[i] + lengths[i]``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _pieces(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> Pieces:
    """Cuts texts where ``begins`` is true and where a text begins."""
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int32)
    encoded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    return Pieces(encoded.dictionary, np.asarray(encoded.indices), np.searchsorted(starts, offsets))


def blank_pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Cuts each text before every blank (U+0020) that follows a character other than white space.

    Byte-level and sentence-piece vocabularies both cut there.  The separators
    1C to 1F count as white space here, since libraries disagree on them.
    """
    at = np.flatnonzero(data == 32)
    a, b, c = (data[np.maximum(at - i, 0)].astype(np.int32) for i in (3, 2, 1))
    two, three = b << 8 | c, a << 16 | b << 8 | c
    # White space outside ASCII: U+0085 and U+00A0; U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
    space = _WHITE[c] | (two == 0xC285) | (two == 0xC2A0) | ((three >= 0xE28080) & (three <= 0xE2808A))
    for character in (0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080):
        space |= three == character
    begins = np.zeros(len(data), bool)
    begins[at[~space]] = True
    return _pieces(data, offsets, begins)


def caseless_pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Pieces for a vocabulary that lower-cases texts and drops white space.

    Texts are cut at ASCII white space, which is left out, and between a Latin
    letter and common punctuation.  Capitals are folded where neither a special
    token nor a letter that combines with marks can be near.
    """
    white = _WHITE[data] & ((data < 28) | (data == 32))
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
    begins = np.zeros(len(data), bool)
    begins[1:] = white[:-1] | (letter[:-1] & _PUNCTUATION[data[1:]])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = ~white
    # The first byte kept after a cut begins a piece, also when white space stands between them.
    cuts = np.cumsum(begins)[kept]
    places = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = data[kept]
    begins = np.ones(len(data), bool)
    begins[1:] = cuts[1:] != cuts[:-1]
    starts = np.flatnonzero(begins)
    if len(starts):
        careful = np.add.reduceat((data >= 0xC4) | (data == 60), starts) > 0
        folded = _LOWER[data]
        data = np.where(np.repeat(careful, np.diff(np.append(starts, len(data)))), data, folded)
    return _pieces(data, places, begins)


def byte_level_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, U+0100 and up in turn for the other bytes.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Remembered:
    """Results for pieces, worked out once for each distinct piece and kept within a bound of bytes."""

    def __init__(self, work_out: Callable[[list[bytes]], list[bytes]]) -> None:
        self._work_out, self._known, self._bytes = work_out, {}, 0

    def __call__(self, pieces: pa.Array) -> list[bytes]:
        keys = pieces.to_pylist()
        if self._bytes > REMEMBERED_BYTES:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, keys))
        missing = [i for i, result in enumerate(results) if result is None]
        new = [keys[i] for i in missing]
        found = self._work_out(new)
        for i, result in zip(missing, found, strict=True):
            results[i] = result
        self._known.update(zip(new, found, strict=True))
        self._bytes += sum(map(len, new)) + sum(map(len, found)) + _ENTRY_BYTES * len(new)
        return results
