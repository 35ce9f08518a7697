"""Texts of an Arrow column as byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of some texts behind each other, and where each one ends.

    A slice holds at most ``max_bytes``, or a single longer text. Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last
