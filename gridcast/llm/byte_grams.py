"""Hashed byte n-grams of words in whole texts."""

from __future__ import annotations

import numpy as np

from gridcast.llm.word_hashing import Words

SIZES = (3, 4, 5)
BUCKET_BITS = 18
_MULTIPLIER = np.uint32(0x9E3779B1)


def word_grams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size: the bucket of the n-gram from each byte on, and whether it lies in one word.

    An n-gram may hold the white space before and after its word, which marks
    the word's edges; every kind of white space counts as a blank.
    """
    inside = np.zeros(len(words.data) + 2, bool)
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts] += 1
    edge[words.ends] -= 1
    inside[1:-1] = np.cumsum(edge[:-1], dtype=np.int8) > 0
    text = np.full(len(words.data) + 2, 32, np.uint32)
    text[1:-1] = np.where(inside[1:-1], words.data, 32)
    out = []
    for size in SIZES:
        n = len(text) - size + 1
        if n <= 0:
            out.append((np.zeros(len(words.data), np.uint32), np.zeros(len(words.data), bool)))
            continue
        value, valid = np.full(n, size, np.uint32), np.ones(n, bool)
        for i in range(size):
            value = (value ^ text[i : i + n]) * _MULTIPLIER
            value ^= value >> np.uint32(15)
            if 0 < i < size - 1:
                valid &= inside[i : i + n]
        value >>= np.uint32(32 - BUCKET_BITS)
        missing = (0, max(len(words.data) - n, 0))
        out.append((np.pad(value, missing)[: len(words.data)], np.pad(valid, missing)[: len(words.data)]))
    return out
