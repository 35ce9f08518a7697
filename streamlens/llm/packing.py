"""Pack documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Whole sequences stand
alone; the shorter pieces are dealt into groups by a hash, each large enough
that it packs about as well as all pieces together, and each group is packed by
one task. A best-fit pass gives a first packing. A local search then improves
it: between the underfull sequences of a group it moves a piece, or exchanges
one piece for one or for two, whenever that makes the fuller sequence fuller,
so that the sum of squared fills rises until sequences run empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.token_ids import text_encoder
from streamlens.session import written_table

SEQUENCE_LENGTH = 2048

# Pieces packed by one task. Each group wastes less than one sequence more than
# a packing of everything would.
GROUP_PIECES = 50_000

# How many of the emptiest sequences the local search tries to empty before it gives up.
PATIENCE = 100


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every document of ``docs`` (``doc_id, text``).

    A document is its token ids and ``end_id``; null and empty texts are the
    latter alone. Documents longer than ``length`` become full pieces, the
    first of which may be shorter. ``ids`` are little-endian unsigned 32-bit
    integers. Rows that repeat a ``doc_id`` each give their own pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range(size % length or length, size + 1, length)]
                rows += [(doc_id, piece, a, b - a, ids[4 * a:4 * b]) for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    names, kinds = ["doc_id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(pieces, "doc_id bigint, piece int, start bigint, length bigint, ids binary"))


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest sequence that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = np.zeros(capacity + 1, bool)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        room = size + int(free[size:].argmax())
        if free[room]:
            at = with_room[room].pop()
            free[room] = bool(with_room[room])
            bins[at].append(piece)
        else:
            at, room = len(bins), capacity
            bins.append([piece])
        if room > size:
            with_room[room - size].append(at)
            free[room - size] = True
    return bins


class _Sequence:
    """One underfull sequence: its pieces as sorted ``(length, piece)`` pairs."""

    def __init__(self, pieces: list[tuple[int, int]]):
        self.pieces = sorted(pieces)
        self.fill = sum(size for size, _ in pieces)

    def take(self, piece: tuple[int, int]) -> None:
        insort(self.pieces, piece)
        self.fill += piece[0]

    def give(self, piece: tuple[int, int]) -> None:
        self.pieces.remove(piece)
        self.fill -= piece[0]


def _step(full: _Sequence, poor: _Sequence, capacity: int) -> bool:
    """Make ``full`` fuller at the cost of ``poor``, by the largest gain there is."""
    room = capacity - full.fill
    best, gain = None, 0
    at = bisect_right(poor.pieces, (room, float("inf")))
    if at:
        best, gain = ([], [poor.pieces[at - 1]]), poor.pieces[at - 1][0]
    for out in full.pieces:
        limit = room + out[0]
        at = bisect_right(poor.pieces, (limit, float("inf")))
        if at and poor.pieces[at - 1][0] - out[0] > gain:
            best, gain = ([out], [poor.pieces[at - 1]]), poor.pieces[at - 1][0] - out[0]
        low, high = 0, at - 1
        while low < high:
            both = poor.pieces[low][0] + poor.pieces[high][0]
            if both > limit:
                high -= 1
                continue
            if both - out[0] > gain:
                best, gain = ([out], [poor.pieces[low], poor.pieces[high]]), both - out[0]
            low += 1
    if best is None:
        return False
    for piece in best[0]:
        full.give(piece)
        poor.take(piece)
    for piece in best[1]:
        poor.give(piece)
        full.take(piece)
    return True


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack pieces of the given lengths; return the pieces' numbers per sequence."""
    bins = _best_fit(lengths, capacity)
    fills = [int(lengths[b].sum()) for b in bins]
    done = [b for b, fill in zip(bins, fills) if fill == capacity]
    open_ = [_Sequence([(int(lengths[i]), i) for i in b]) for b, fill in zip(bins, fills) if fill < capacity]
    stuck = 0
    while stuck < min(PATIENCE, len(open_) - 1) and sum(s.fill for s in open_) <= capacity * (len(open_) - 1):
        open_.sort(key=lambda s: s.fill)
        poor, changed = open_[stuck], False
        for full in reversed(open_[stuck + 1:]):
            while poor.pieces and full.fill < capacity and _step(full, poor, capacity):
                changed = True
            if not poor.pieces:
                break
        # What one sequence has gained or lost may free those that were stuck before.
        stuck = 0 if changed else stuck + 1
        done += [[i for _, i in s.pieces] for s in open_ if s.fill == capacity]
        open_ = [s for s in open_ if 0 < s.fill < capacity]
    return done + [[i for _, i in s.pieces] for s in open_ if s.pieces]


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id, offset`` to ``pieces`` (with ``doc_id, piece, length`` and any other columns).

    Sequences have arbitrary numbers; offsets leave no gap from 0. No piece may
    be longer than ``length``. Columns of these names that exist already are
    replaced. An empty table gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset", "pack_group")
    whole = F.col("length") == length
    short = pieces.where(~whole)
    groups = max(1, -(-short.count() // group_pieces))
    names = [field.name for field in pieces.schema]

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for number, members in enumerate(pack_lengths(sizes, length)):
            sequence[members] = number * groups + key[0].as_py()
            offset[members] = np.cumsum([0, *sizes[members[:-1]]])
        return (table.select(names).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    packed = (short.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
              .groupBy("pack_group").applyInArrow(pack, schema))
    alone = pieces.where(whole).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone)


def packed_digest(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of ``docs`` goes: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Texts are encoded once; only the digests are packed."""
    pieces = token_pieces(docs, tokenizer, end_id, length)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(written_table(digests, "token-pieces"), length)
