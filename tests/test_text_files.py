"""Text files: line numbers, line breaks, empty files and event time."""

import gzip
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from streamlens.sources import text_files
from streamlens.sources.text_files import read_lines, read_numbered_lines, with_event_time, write_lines


def write(folder, name, data: bytes, mtime):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="numbered-")
    write(folder, "a.txt", "Oslo,5\r\nRome,7\n\nParis,1".encode(), 1_700_000_000)
    write(folder, "b.txt", b"x\n", 1_700_000_100)
    write(folder, "c.txt", b"", 1_700_000_200)
    rows = read_numbered_lines(spark, folder).collect()
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in rows)
    assert got == [("a.txt", 1, "Oslo,5"), ("a.txt", 2, "Rome,7"), ("a.txt", 3, ""), ("a.txt", 4, "Paris,1"),
                   ("b.txt", 1, "x")]
    times = {os.path.basename(r.file_path): r.modified_at for r in rows}
    assert times["b.txt"].replace(tzinfo=timezone.utc) == datetime.fromtimestamp(1_700_000_100, timezone.utc)


def test_event_time_is_file_modification_time(spark):
    folder = tempfile.mkdtemp(prefix="event-time-")
    write(folder, "w.txt", b"Oslo,5\nRome,7\n", 1_700_000_000)
    df = with_event_time(spark.read.text(folder)).select("value", "event_time").collect()
    assert {r.event_time.replace(tzinfo=timezone.utc) for r in df} == \
        {datetime.fromtimestamp(1_700_000_000, timezone.utc)}


def test_write_then_read_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = ["", "  ", "\tx", "Ünïcödé 😀", "same", "same", "y" * 5000]
    df = spark.createDataFrame([(l,) for l in lines], "line string").repartition(3)
    write_lines(df, os.path.join(folder, "out"), "line")
    back = read_lines(spark, os.path.join(folder, "out")).select(F.col("value")).collect()
    assert sorted(r.value for r in back) == sorted(lines)


def test_a_task_reads_many_small_files(spark):
    name, folder = "spark.sql.files.openCostInBytes", tempfile.mkdtemp(prefix="small-")
    for i in range(400):
        write(folder, f"{i}.txt", b"x\n", 1_700_000_000)
    spark.conf.unset(name)
    assert read_lines(spark, folder).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    spark.conf.unset(name)
    assert read_numbered_lines(spark, folder).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(name, "1k")
    assert read_lines(spark, folder).count() == 400 and spark.conf.get(name) == "1k"
    spark.conf.unset(name)


def test_small_files_are_read_whole_and_as_the_text_source_reads_them(spark, tmp_path, monkeypatch):
    # Made up for the test: every kind of line break, a byte order mark, bytes that are no UTF-8.
    contents = [b"a\nb\r\nc\rd", b"\n\n", b"", b"\xef\xbb\xbfhello\n", b"caf\xc3\xa9 \xff\xfe\n\n end", "İstanbul 😀\r\n".encode()]
    for n, content in enumerate(contents):
        (tmp_path / f"f{n}.txt").write_bytes(content)
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"packed\nlines\n"))

    def rows(df):
        return sorted((r["path"].rsplit("/")[-1], bytes(r["value"])) for r in df.collect())

    expected = rows(spark.read.text(str(tmp_path)).select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("path")))
    found = text_files.read_lines(spark, str(tmp_path))
    assert rows(found.select(F.col("value").cast("binary"), F.col("file_path").alias("path"))) == expected
    # Longer files go through the text source.
    monkeypatch.setattr(text_files, "SMALL_FILE", 9)
    found = text_files.read_lines(spark, str(tmp_path))
    assert rows(found.select(F.col("value").cast("binary"), F.col("file_path").alias("path"))) == expected


def test_small_files_need_no_text_scan(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    plan = text_files.read_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan.replace("BinaryFile", "binaryFile") and "Format: Text" not in plan
