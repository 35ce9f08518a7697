"""Sets of hashed word shingles, computed for whole Arrow columns at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A
word's hash is a polynomial in its bytes; a shingle's hash combines those of its
words. All of it is array arithmetic modulo 2**64 over the text buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from streamlens.llm.text_arrays import text_slices

WORDS = 5

# Text hashed at once; the arrays that this takes are some 40 times as large.
SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240506)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base, np.uint64)]), dtype=np.uint64)


_power, _inverse = _powers(_BASE, SLICE_BYTES), _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _slice_sets(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The sets of the texts that lie behind each other in ``data``."""
    global _power, _inverse
    if len(data) > len(_power):
        _power, _inverse = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    starts = np.concatenate([[0], ends[:-1]])
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    filled = starts[starts < ends]
    begins[filled] = word[filled]
    at = np.flatnonzero(begins)
    empty = np.empty(0, np.uint64)
    if not len(at):
        yield from (empty for _ in ends)
        return
    words = mix(np.add.reduceat(_BYTE[data] * _power[:len(data)], at) * _inverse[at])
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    shingles = mix(sum(padded[k:k + len(words)] * _PLACE[k] for k in range(WORDS)))
    for first, last in zip(np.searchsorted(at, starts).tolist(), np.searchsorted(at, ends).tolist()):
        if last - first >= WORDS:
            yield np.unique(shingles[first:last - WORDS + 1])
        elif last > first:
            few = words[first:last]
            yield mix((few * _PLACE[:len(few)]).sum(keepdims=True) + _PLACE[WORDS])
        else:
            yield empty


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle; null, empty and blank
    texts have none.
    """
    for data, ends in text_slices(texts, SLICE_BYTES):
        yield from _slice_sets(data, ends)
