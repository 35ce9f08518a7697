"""Token ids of whole texts, encoded piece by piece.

Tokenizers that split a text into words, numbers, punctuation and white space never
join a character with white space behind it, nor a letter with another character
behind it. Between such neighbours a text can be cut, and its ids are those
of its pieces. Pieces repeat far more often than texts. They are told apart as an
Arrow dictionary, each worker encodes a piece once, and the ids of all texts are
then put together with array operations.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

# Spark runs one task per core; threads of the tokenizer would only contend.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from streamlens.llm.text_arrays import text_slices

# What a worker keeps of the pieces it has seen: beyond these sizes it starts afresh.
MAX_PIECES, MAX_BYTES = 300_000, 1 << 26

# Text encoded at once; the arrays that this takes are some 20 times as large.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_LETTER = np.isin(_BYTES | 32, np.arange(97, 123)) & (_BYTES < 128)
_BLANK = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])

# Latin letters of two bytes, U+00C0 to U+024F but for the signs of multiplication and division.
# A lower-cased U+0130 ends with a combining dot, which is none either.
_NO_LETTERS = [0xC397, 0xC3B7, 0xC4B0]
_LATIN = [chr(c) for c in range(0xC0, 0x250) if c not in (0xD7, 0xF7)]


def _piece_starts(data: np.ndarray, ends: np.ndarray, barred: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts that lie behind each other in ``data`` begin.

    Cuts are made only where both neighbours are known for certain: at white space
    behind other characters, at ASCII signs behind Latin letters unless they are
    ``barred``, and behind a single line break.
    """
    lead = np.concatenate([data[:1] * 0, data[:-1]])
    solid = _VISIBLE[data] | ((lead >= 0xC3) & (lead <= 0xDF))
    letter = _LETTER[data] | ((lead >= 0xC3) & (lead <= 0xC9) & ~np.isin(lead.astype(np.uint16) << 8 | data, _NO_LETTERS))
    begins = np.zeros(len(data), bool)
    begins[1:] = (solid[:-1] & _BLANK[data[1:]]) | (letter[:-1] & (_VISIBLE & ~_LETTER & ~barred)[data[1:]])
    begins[2:] |= solid[:-2] & (data[1:-1] == 10) & _VISIBLE[data[2:]]
    starts = np.concatenate([[0], ends[:-1]])
    begins[starts[starts < ends]] = True
    return np.flatnonzero(begins)


class TextEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` does: strings
    that spell one of the tokenizer's added tokens become that token."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # No text is cut at the signs that added tokens consist of.
        added = "".join(token.content for token in self._tokenizer.get_added_tokens_decoder().values())
        self._barred = np.isin(_BYTES, list(added.encode()))
        self._letters = self._letter_forms()
        self._word = re.compile(f" ?[{''.join(map(chr, self._letters.keys() - {32}))}]+")
        self._forget()

    def _letter_forms(self) -> dict[int, str]:
        """How the model is shown each Latin letter, and a space before letters."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer

        def shown(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        forms = {ord(c): shown(c) for c in [*string.ascii_letters, *_LATIN]}
        return {c: form[0] for c, form in forms.items() if len(form) == 1} | {32: shown(" a")[0].removesuffix(shown("a")[0])}

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._bytes = 0
        self._ids = np.empty(0, "<u4")
        self._ends = np.zeros(1, np.int64)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece. Words need no splitting, so the model gets them at once."""
        tokenize, is_word, letters = self._tokenizer.model.tokenize, self._word.fullmatch, self._letters
        coded = [[token.id for token in tokenize(piece.translate(letters))] if is_word(piece) else None for piece in pieces]
        others = [i for i, ids in enumerate(coded) if ids is None]
        for i, found in zip(others, self._tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            coded[i] = found.ids
        return coded

    def _learn(self, pieces: list[bytes]) -> None:
        new = [piece for piece in pieces if piece not in self._places]
        if len(self._places) + len(new) > MAX_PIECES or self._bytes > MAX_BYTES:
            self._forget()
            new = pieces
        coded = self._encode_pieces([piece.decode() for piece in new])
        self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
        self._bytes += sum(map(len, new))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(coded), "<u4", sizes.sum())])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null texts are empty."""
        for data, ends in text_slices(texts, SLICE_BYTES):
            at = _piece_starts(data, ends, self._barred)
            if not len(at):
                yield from (b"" for _ in ends)
                continue
            edges = np.append(at, len(data)).astype(np.int64)
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._learn(distinct)
            place = np.fromiter(map(self._places.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
            first, size = self._ends[place], self._ends[place + 1] - self._ends[place]
            before = np.concatenate([[0], np.cumsum(size)])
            ids = self._ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])].tobytes()
            cuts = 4 * before[np.searchsorted(at, np.concatenate([[0], ends]))]
            yield from (ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist()))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and worker process."""
    return TextEncoder(path)
