"""WARC archives: write pages as records, and read large files in parallel.

A WARC file can be read from the middle only at a record's start, and the line
that starts a record may also occur inside a page. The reader therefore treats
every such line as a candidate. Each task notes for its block of the file where
each candidate's successor must begin, by the length the record states. A
record is real if the chain of successors that begins at the start of the file
reaches it. Chains are followed within each block first; between blocks, pointers are
doubled, so that a file of n blocks takes log2(n) steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import written_table

MAGIC = "WARC/1.1\r\n"
# Payloads below this size are always stored, even if they repeat.
REVISIT_BYTES = 100

_HEADER = re.compile(rb"^([A-Za-z-]+): *([^\r\n]*)\r$", re.M)
# Places count from the start of the block until ``read_warc`` has added up the blocks.
_INDEX = pa.schema([("file", pa.string()),
                    *[(name, pa.int64()) for name in ("block", "start", "next", "exit", "body", "length", "stop")],
                    ("whole", pa.bool_()), ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
_NOWHERE = -1 - len(MAGIC)


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) to a folder of uncompressed WARC files.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    id is stored as a response; the others become revisit records that refer
    to it and hold no payload. Null html is an empty payload, and a null url is left
    out. Pages without an id are stored as they are.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    first = written_table(
        pages.where((F.col("bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
        .select("digest", "first"), "first-pages")
    revisit = F.col("first") < F.col("page_id")

    def header(name: str, *value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(MAGIC), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        header("WARC-Date", F.lit(date)), header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        header("WARC-Refers-To", F.lit("<urn:page:"), F.when(revisit, F.col("first")).cast("string"), F.lit(">")),
        header("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        header("WARC-Payload-Length", F.col("bytes").cast("string")), header("Content-Type", F.lit("text/html")),
        header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"))
    # The text writer adds the last line feed.
    pages.join(first, "digest", "left").select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, value``: the bytes between magic lines, in order within each block of a file."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").cast("binary")))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """``file, block, place, value`` with the place of each fragment from the block's first."""
    current, place = None, 0
    for batch in batches:
        for file, block, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != current:
                current, place = (file, block), 0
            yield file, block, place, value
            place += len(value) + len(MAGIC)


def _parse(value: bytes) -> tuple[int, int, list]:
    """Where a record's payload begins and its length, and its fields; no length if it is no record."""
    end = value.find(b"\r\n\r\n")
    found = {name.lower(): text for name, text in _HEADER.findall(value[:end + 2])} if end >= 0 else {}

    def number(name: bytes) -> int | None:
        digits = re.search(rb"-?[0-9]{1,19}(?=>?$)", found.get(name, b""))
        return int(digits[0]) if digits and abs(int(digits[0])) < 1 << 63 else None

    length = number(b"content-length")
    return end + 4, -1 if length is None or length < 0 else length, [
        found.get(b"warc-type", b"").decode("utf-8", "replace"), number(b"warc-record-id"), number(b"warc-refers-to"),
        found.get(b"warc-payload-digest", b"").decode("utf-8", "replace").removeprefix("sha256:"), number(b"warc-payload-length")]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate records per block, each with its successor and where its chain leaves the block."""
    def block_rows(rows: list[list]) -> pa.RecordBatch:
        exits: dict[int, int] = {}
        for row in reversed(rows):
            row[4] = exits[row[2]] = exits.get(row[3], row[3])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)

    rows: list[list] = []
    for file, block, place, value in _placed(batches):
        if rows and (file, block) != (rows[0][0], rows[0][1]):
            yield block_rows(rows)
            rows = []
        body, length, fields = _parse(value)
        start, end = place - len(MAGIC), body + length + 4
        whole = length >= 0 and end == len(value)
        if whole and fields[0] != "revisit":
            payload = value[body:body + length]
            fields[3:] = [hashlib.sha256(payload).hexdigest(), length]
        rows.append([file, block, start, place + end if length >= 0 else _NOWHERE, 0, place + body, length,
                     place + len(value) + len(MAGIC), whole, *fields])
    if rows:
        yield block_rows(rows)


def _walk(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The records of one block that its entry leads to."""
    row_at = {start: row for row, start in enumerate(table["start"].to_pylist())}
    following, at, real = table["next"].to_pylist(), table["entry"][0].as_py(), []
    while at in row_at:
        real.append(row_at[at])
        at = following[row_at[at]]
    return table.drop_columns("entry").take(pa.array(real, pa.int64()))


def _payload_digest(table: pa.Table) -> pa.Table:
    """The digest of one payload that magic lines have cut into fragments."""
    table = table.sort_by("place")
    begin = table["body"][0].as_py() - table["place"][0].as_py()
    payload = MAGIC.encode().join(table["value"].to_pylist())[begin:begin + table["length"][0].as_py()]
    return table.slice(0, 1).select(["file", "start"]).append_column(
        "joined_digest", pa.array([hashlib.sha256(payload).hexdigest()])).append_column(
        "joined_bytes", pa.array([len(payload)], pa.int64()))


def _entries(records: DataFrame, blocks: int) -> DataFrame:
    """``file, start``: where the chain from the start of each file enters each of its blocks."""
    reached = records.where("start = 0").select("file", "start")
    jumps = records.select("file", "start", F.col("exit").alias("to"))
    for _ in range(max(0, blocks - 1).bit_length()):
        reached = written_table(reached.union(reached.join(jumps, ["file", "start"]).select("file", "to")).distinct(), "entries")
        onward = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("further"))
        jumps = written_table(jumps.join(onward, ["file", "to"]).select("file", "start", F.col("further").alias("to")), "jumps")
    return reached


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in ``path``: ``file, start, record_type, page_id,
    payload_bytes, payload_digest, refers_to``.

    Size and SHA-256 digest are those of the payload as read; a revisit record
    gives those of the full payload it stands for. Reading a file ends where a record states
    no length or a wrong one. An empty folder of files gives no rows.
    """
    schema = ", ".join(f"{f.name} {({'int64': 'bigint', 'bool': 'boolean'}).get(str(f.type), str(f.type))}" for f in _INDEX)
    found = written_table(_fragments(spark, path).mapInArrow(_candidates, schema), "warc-candidates")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written_table(found.groupBy("file", "block").agg(F.max("stop").alias("span")).select(
        "file", "block", F.coalesce(F.sum("span").over(before), F.lit(0)).alias("base"),
        F.count("*").over(Window.partitionBy("file")).alias("blocks")), "warc-blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    records = found.join(blocks, ["file", "block"]).withColumns({
        name: F.when(F.col(name) != _NOWHERE, F.col(name) + F.col("base")).otherwise(F.lit(None))
        for name in ("next", "exit")} | {name: F.col(name) + F.col("base") for name in ("start", "body")}).drop("base", "blocks")
    entries = records.join(_entries(records, most), ["file", "start"]).select("file", "block", F.col("start").alias("entry"))
    real = written_table(records.join(entries, ["file", "block"]).groupBy("file", "block").applyInArrow(_walk, schema), "warc-records")

    cut = real.where("not whole and length >= 0").select("file", "start", "body", "length")
    if not cut.isEmpty():
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file, block, place, value in _placed(batches):
                yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "place": [place], "value": [value]})

        fragments = (_fragments(spark, path).mapInArrow(placed, "file string, block bigint, place bigint, value binary")
                     .join(blocks, ["file", "block"]).withColumn("place", F.col("place") + F.col("base")))
        within = (F.col("place") > F.col("start")) & (F.col("place") < F.col("body") + F.col("length"))
        joined = (fragments.join(cut, "file").where(within).select("file", "start", "body", "length", "place", "value")
                  .groupBy("file", "start").applyInArrow(_payload_digest, "file string, start bigint, joined_digest string, joined_bytes bigint"))
        real = real.join(joined, ["file", "start"], "left").withColumns({
            "payload_digest": F.coalesce("joined_digest", "payload_digest"),
            "payload_bytes": F.coalesce("joined_bytes", "payload_bytes")})
    return real.select("file", "start", "record_type", "page_id", "payload_bytes", "payload_digest", "refers_to")
