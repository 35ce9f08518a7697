"""Fill-in-the-middle documents: cut texts in three and move the middle to the end.

A model that reads ``prefix suffix middle`` learns to fill gaps. A text is cut between its
units, its code points. One match of ``(unit)*`` against the whole text keeps where
every repetition ended; that list gives the number of units and both cuts.

The random choices for a document depend on ``seed`` and its id alone: the cuts, whether the text
stays plain, and whether the suffix comes first (``spm``) or second (``psm``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Shares of the documents in per cent: left plain, and of the others those with the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_UNITS = regex.compile("(.)*", regex.DOTALL)

# Code points matched at once. A match takes some 120 bytes for each, so longer texts take several.
MATCH_CHARS = 1 << 21


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends."""
    if len(text) <= MATCH_CHARS:
        return _UNITS.fullmatch(text).ends(1)
    return [end for at in range(0, len(text), MATCH_CHARS) for end in _UNITS.fullmatch(text, at, at + MATCH_CHARS).ends(1)]


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th random 32-bit integer of a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        draws = (batch[name].to_pylist() for name in ("cut_a", "cut_b", "stays", "suffix_first"))
        for text, a, b, stays, suffix_first in zip(batch["text"].to_pylist(), *draws):
            text = text or ""
            ends = [0, *unit_ends(text)]
            first, last = sorted((a % len(ends), b % len(ends)))
            prefix, middle, suffix = text[:ends[first]], text[ends[first]:ends[last]], text[ends[last]:]
            if stays or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((len(ends) - 1, "plain", None, None, text))
            elif suffix_first:
                rows.append((len(ends) - 1, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
            else:
                rows.append((len(ends) - 1, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(values, kind) for values, kind in zip(columns, kinds))],
                                         ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    ``n`` counts the code points of the text. Null texts are empty. Empty texts and those that hold
    one of the marks stay plain; plain rows have null lengths. Rows that repeat an id are cut by the same
    random numbers, and so are those with a null id. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", _draw(0, seed).alias("cut_a"), _draw(1, seed).alias("cut_b"),
                       (_draw(2, seed) % 100 >= 100 - PLAIN_PERCENT).alias("stays"),
                       (_draw(3, seed) % 100 < SUFFIX_FIRST_PERCENT).alias("suffix_first"))
    return rows.mapInArrow(
        _rearrange, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of. No text between the marks holds any of them."""
    middle = F.substring_index(output, MIDDLE, -1)
    before = F.substring_index(output, MIDDLE, 1)

    def split(first: str, second: str) -> tuple[Column, Column]:
        return F.replace(F.substring_index(before, second, 1), F.lit(first), F.lit("")), F.substring_index(before, second, -1)

    psm, spm = split(PREFIX, SUFFIX), split(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(psm[0], middle, psm[1]))
            .when(form == "spm", F.concat(spm[1], middle, spm[0])).otherwise(output))
