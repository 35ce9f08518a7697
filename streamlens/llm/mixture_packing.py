"""Pack documents into sequences that all hold the same mixture of sources.

The documents of a source form a queue. Windows of one sequence each are filled by deficit round-robin:
every window credits each source with its share of the window, and a source puts in tokens
worth its credit. Credit too small for a piece worth training on is carried to the
next window. A window that is full cuts the piece at its end, so no sequence needs padding.

Partitions fill windows side by side. Each takes the stretch of every queue that is due by
then, up to a fraction of a token, so that no source enters a partition with a debt, and
goes on with the window that the partition before it has left open.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.token_ids import text_encoder
from streamlens.session import written_table

SEQUENCE_LENGTH = 4096

# Tokens that one task packs.
PARTITION_TOKENS = 1 << 20

# Documents are cut into no shorter pieces than this, but at the end of a sequence.
LEAST_PIECE = 256


def queued_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``segment, source, place, doc_id, doc_tokens, ids`` for every row of ``docs`` (``doc_id, source, text``).

    A document is its token ids and ``end_id``; null and empty texts are the latter alone.
    ``place`` counts the tokens of the same source before it in its segment.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, queued = text_encoder(tokenizer), {}
        for batch in batches:
            places, sizes, coded = [], [], []
            for source, ids in zip(batch["source"].to_pylist(), encoder.encode(batch["text"])):
                coded.append(ids + end)
                sizes.append(len(coded[-1]) // 4)
                places.append(queued.get(source, 0))
                queued[source] = places[-1] + sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["segment"], batch["source"], pa.array(places, pa.int64()), batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(coded, pa.binary())], ["segment", "source", "place", "doc_id", "doc_tokens", "ids"])

    return (docs.select(F.spark_partition_id().alias("segment"), F.col("source").cast("string"), F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "segment int, source string, place bigint, doc_id bigint, doc_tokens bigint, ids binary"))


class _Sequences:
    """Where sequences lie in the stream of all ``total`` tokens: full ones first, then
    the rest in sequences whose lengths are powers of two, which need no padding either."""

    def __init__(self, total: int, length: int):
        self.length, self.full = length, total // length
        rest = total % length
        sizes = [1 << bit for bit in reversed(range(length.bit_length())) if rest >> bit & 1]
        self.ends = self.full * length + np.cumsum([0, *sizes])

    def at(self, position: int) -> tuple[int, int, int]:
        """The sequence at ``position``, the offset there and the tokens up to its end."""
        number, offset = divmod(position, self.length)
        if number < self.full:
            return number, offset, self.length - offset
        number = int(np.searchsorted(self.ends, position, "right"))
        return self.full + number - 1, position - int(self.ends[number - 1]), int(self.ends[number]) - position


def fill_windows(queues: list[list[tuple[int, int]]], position: int, sequences: _Sequences,
                 least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal queues of ``(row, tokens)`` into the windows from ``position`` on.

    Yields ``row, start, length, sequence, offset`` for every piece; ``start`` counts from the row's first token.
    """
    waiting = [deque(queue) for queue in queues]
    begun, credit = [0] * len(queues), [0.0] * len(queues)
    sizes = [sum(tokens for _, tokens in queue) for queue in queues]
    left = total = sum(sizes)
    while left:
        sequence, offset, room = sequences.at(position)
        window = room = min(room, left)
        for source, size in enumerate(sizes):
            credit[source] += window * size / total

        def put(source: int, tokens: int) -> tuple[int, int, int, int, int]:
            nonlocal room, offset
            row, size = waiting[source][0]
            piece = row, begun[source], tokens, sequence, offset
            begun[source] += tokens
            if begun[source] == size:
                waiting[source].popleft()
                begun[source] = 0
            credit[source] -= tokens
            room, offset = room - tokens, offset + tokens
            return piece

        def piece_of(source: int, tokens: int) -> int:
            """About so many tokens of the first waiting row, leaving no short rest."""
            rest = waiting[source][0][1] - begun[source]
            return min(rest if rest - tokens < least else tokens, room)

        for source, queue in enumerate(waiting):
            while queue and room and credit[source] >= min(least, queue[0][1] - begun[source]):
                yield put(source, piece_of(source, int(credit[source])))
        # What is left of the window goes to those owed most, a short piece each.
        while room:
            source = max((s for s, queue in enumerate(waiting) if queue), key=credit.__getitem__)
            yield put(source, piece_of(source, least))
        position, left = position + window, left - window


def pack_mixture(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH,
                 weights: Mapping[str, float] | None = None, least_piece: int = LEAST_PIECE) -> DataFrame:
    """``doc_id, source, start, length, doc_tokens, ids, sequence_id, offset``: one row per piece.

    ``weights`` says how many tokens of each source a sequence holds relative to the others, as long as
    the source lasts; sources that it doesn't name weigh 1. By default these are the sources'
    sizes, so that all sequences hold the mixture of the whole corpus, each source to within some ``least_piece``
    tokens. Every token is packed once.
    ``ids`` are little-endian unsigned 32-bit integers. Null sources form a source of their own; rows that
    repeat a ``doc_id`` are packed one by one. An empty table gives no rows.
    """
    tokens = written_table(queued_tokens(docs, tokenizer, end_id), "queued-tokens")
    stretches = tokens.groupBy("source", "segment").agg(F.sum("doc_tokens").alias("size"))
    earlier = Window.partitionBy("source").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    weight = F.col("queue_size").cast("double")
    if weights is not None:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weight = F.coalesce(F.try_element_at(named, F.col("source")) if weights else F.lit(None), F.lit(1.0))
    stretches = written_table(
        stretches.select("source", "segment", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                         F.sum("size").over(whole).alias("queue_size"))
        .withColumn("weight", weight), "queue-stretches")
    queues = stretches.where("before = 0").agg(
        F.max(F.col("queue_size") / F.col("weight")), F.sum("weight"), F.sum("queue_size")).first()
    last, weight_sum, total = queues[0] or 0, queues[1] or 0, queues[2] or 0
    partitions = max(1, int(np.ceil(last * weight_sum / PARTITION_TOKENS)))
    sequences = _Sequences(total, length)

    # Partition p takes the tokens of a queue from border(p) to border(p + 1).
    rate = F.col("weight") * F.lit(last / partitions)

    def border(partition: Column) -> Column:
        return F.when(partition >= partitions, F.col("queue_size")).otherwise(
            F.least(F.floor(partition * rate), F.col("queue_size")))

    begin, end = F.col("before") + F.col("place"), F.col("before") + F.col("place") + F.col("doc_tokens")
    near = F.sequence(F.greatest(F.floor(begin / rate) - 1, F.lit(0)), F.least(F.floor(end / rate) + 1, F.lit(partitions - 1)))
    held = F.filter(near, lambda p: F.greatest(begin, border(p)) < F.least(end, border(p + 1)))
    first, past = F.greatest(begin, border(F.col("partition"))), F.least(end, border(F.col("partition") + 1))
    pieces = (tokens.alias("t").join(stretches.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")) & (F.col("t.segment") == F.col("s.segment")))
              .select("t.*", "before", "queue_size", "weight").withColumn("partition", F.explode(held))
              .select("partition", "source", "doc_id", "doc_tokens", first.alias("queued"), (first - begin).alias("cut"),
                      (past - first).alias("size"), "ids"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    places = written_table(pieces.groupBy("partition").agg(F.sum("size").alias("size")).select(
        "partition", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("position")), "partition-places")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("queued", "ascending")])
        source = table["source"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        queues_: dict[int, list[tuple[int, int]]] = {}
        for row, (number, size) in enumerate(zip(source.tolist(), table["size"].to_pylist())):
            queues_.setdefault(number, []).append((row, size))
        dealt = np.array(list(fill_windows(list(queues_.values()), table["position"][0].as_py(), sequences, least_piece)), np.int64)
        row, start, size, sequence, offset = dealt.T
        ids = table["ids"].to_pylist()
        found = table.select(["doc_id", "source", "doc_tokens"]).take(pa.array(row))
        return pa.table({
            "doc_id": found["doc_id"], "source": found["source"], "start": start + table["cut"].to_numpy()[row], "length": size,
            "doc_tokens": found["doc_tokens"],
            "ids": pa.array([ids[r][4 * a:4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), size.tolist())], pa.binary()),
            "sequence_id": sequence, "offset": offset})

    return (pieces.withColumn("ids", F.substring("ids", 4 * F.col("cut") + 1, 4 * F.col("size")))
            .join(places, "partition").groupBy("partition").applyInArrow(
                pack, "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"))
