"""Token-id files: byte planes of fixed-size id blocks, compressed, with an index.

Ids below 2**16 leave the upper two bytes of every 32-bit integer zero, and the
two lower bytes are distributed differently. Each block of ids is therefore
transposed into four byte planes, and each plane is compressed on its own.

A file set is a folder of Parquet files with one row per chunk. A chunk holds
whole documents, at least ``CHUNK_IDS`` ids where there are as many, as

* ``segment``, ``place``: segments follow each other in ascending document
  order; ``place`` counts the ids of the segment before this chunk;
* ``doc_ids``, ``n_tokens``: the index of its documents;
* ``planes``: for each block of ``BLOCK_IDS`` ids its four compressed planes.

Parquet supplies the commit protocol, so that a lost executor leaves no partial
file behind, and lets a reader fetch the index without the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.token_ids import text_encoder
from streamlens.session import written_table

BLOCK_IDS = 1 << 14
CHUNK_IDS = 1 << 18

CHUNK_SCHEMA = ("segment int, place bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
                "planes array<array<binary>>")


def to_planes(ids: bytes) -> list[list[bytes]]:
    """Cut little-endian 32-bit ids into blocks; give each block's compressed byte planes."""
    pack = zstandard.ZstdCompressor(level=3).compress
    step = 4 * BLOCK_IDS
    blocks = (np.frombuffer(ids[at:at + step], np.uint8).reshape(-1, 4) for at in range(0, len(ids), step))
    return [[pack(np.ascontiguousarray(plane).data) for plane in block.T] for block in blocks]


def from_planes(planes: list[list[bytes]]) -> bytes:
    """The inverse of :func:`to_planes`."""
    unpack = zstandard.ZstdDecompressor().decompress
    return b"".join(np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in block], axis=1).tobytes()
                    for block in planes)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (``doc_id, text``) and write them to ``path`` by ascending ``doc_id``.

    Every document ends with ``end_id``; null and empty texts consist of it
    alone. Rows that repeat a ``doc_id`` are written next to each other, in
    the order of their texts; null ids come first. The tokenizer file must be
    at the same path on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        segment, place, held, ids, doc_ids, sizes = 0, 0, 0, [], [], []

        def row():
            return pa.RecordBatch.from_pydict(
                {"segment": [segment], "place": [place], "doc_ids": [doc_ids], "n_tokens": [sizes],
                 "planes": [to_planes(b"".join(ids))]}, schema=arrow_schema)

        for batch in batches:
            for segment, doc_id, text_ids in zip(batch["segment"].to_pylist(), batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids.append(text_ids + end)
                doc_ids.append(doc_id)
                sizes.append(len(ids[-1]) // 4)
                held += sizes[-1]
                if held >= CHUNK_IDS:
                    yield row()
                    place, held, ids, doc_ids, sizes = place + held, 0, [], [], []
        if doc_ids:
            yield row()

    arrow_schema = pa.schema([("segment", pa.int32()), ("place", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("n_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.list_(pa.binary())))])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().alias("segment"), F.col("doc_id").cast("long"), "text")
     .mapInArrow(chunks, CHUNK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. Only the index, one sum per
    segment, is read to place the segments behind each other.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = written_table(
        chunks.groupBy("segment").agg(F.sum(size).alias("size"))
        .select("segment", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("segment_start")), "token-segments")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment, place, doc_ids, sizes, planes = (column[row].as_py() for column in batch.columns)
                ids, ends = from_planes(planes), np.cumsum([0, *sizes])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment] * len(sizes), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(ends[:-1] + place, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["segment", "doc_id", "place", "n_tokens", "ids"])

    return (chunks.mapInArrow(documents, "segment int, doc_id bigint, place bigint, n_tokens bigint, ids binary")
            .join(segments, "segment")
            .select("doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", "ids"))
