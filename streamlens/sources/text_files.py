"""Line-oriented text files: read, read with line numbers, write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import expect_small_files

LINE_BREAK = r"\r\n|\r|\n"

# Files up to this many bytes are read whole and then cut into lines. Spark's text source sets up a
# Hadoop job configuration for each file, which takes far longer than reading a small one.
SMALL_FILE = 1 << 20
# The text source unpacks files with these names.
PACKED_NAME = r"\.(gz|bz2|deflate|snappy|lz4|zst|xz|passthrough)$"


def with_event_time(df: DataFrame, col: str = "event_time") -> DataFrame:
    """Give rows read from files their file's modification time as event
    time: text lines carry no timestamp of their own, and the modification
    time stays the same when the files are read again."""
    return df.withColumn(col, F.col("_metadata.file_modification_time"))


def read_lines(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    """One row per line (``value``) of every file under ``path`` (recursively),
    with ``file_path`` and ``modified_at`` from the file metadata."""
    expect_small_files(spark)
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    meta = (F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("modified_at"))
    # Spark applies conditions on file metadata to its list of files, so no other file is opened.
    small = (F.col("_metadata.file_size") <= SMALL_FILE) & ~F.col("_metadata.file_name").rlike(PACKED_NAME)
    files = reader.format("binaryFile").load(path)
    lines = files.where(small).select(F.explode(_byte_lines(F.col("content"))).alias("value"), *meta)
    lines = lines.withColumn("value", F.encode("value", "ISO-8859-1").cast("string"))
    if files.where(~small).select(*meta).isEmpty():
        return lines
    return lines.unionByName(reader.text(path).where(~small).select("value", *meta))


def _byte_lines(content: Column) -> Column:
    """Lines of a file as the text source cuts them, one character for each byte, so that no byte changes."""
    text = F.regexp_replace(F.decode(content, "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    return split_numbered_lines(text)


def split_numbered_lines(text: Column) -> Column:
    """Lines of a whole file as an array; a final line break ends the last
    line rather than starting an empty one, and an empty file has no lines."""
    body = F.regexp_replace(text, rf"({LINE_BREAK})\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def numbered_lines(files: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode whole-file rows into ``(*keep, line_no, line)``, 1-based."""
    exploded = files.select(*keep, F.posexplode(split_numbered_lines(F.col(text_col))).alias("_pos", "line"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``(file_path, file_name, modified_at, line_no, line)`` for every line.

    Files are read whole (one row per file, then split), which is how the
    line numbers are known; it suits landing files of bounded size.
    """
    expect_small_files(spark)
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.format("binaryFile").load(path).select(
        F.col("content").cast("string").alias("value"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
    return numbered_lines(files, "value", ("file_path", "file_name", "modified_at"))


def write_lines(df: DataFrame, path: str, col: str = "value", mode: str = "errorifexists") -> None:
    """Write one column as text files, one value per line; the number of
    files follows the DataFrame's partitioning."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)
