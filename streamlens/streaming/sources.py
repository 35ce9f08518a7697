"""Streaming sources with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import expect_small_files

# By default the file source skips files much older than the newest one it has
# seen. No file may be lost here, however late it is copied into the folder.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}

READINGS_SCHEMA = ("reading_id long, location string, temperature int, event_time timestamp, "
                   "arrival_time timestamp")

WHOLE_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def readings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings landing as Parquet files in ``folder``, read in file order."""
    reader = spark.readStream.options(**NO_AGE_LIMIT).schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_files_stream(spark: SparkSession, folder: str, glob: str | None = None, whole_files: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` (recursively), one row per line, or per
    file with ``whole_files``; with the file's path and modification time.
    The source remembers every path it has read in its checkpoint."""
    expect_small_files(spark)
    reader = spark.readStream.format("text").options(**NO_AGE_LIMIT).option("recursiveFileLookup", "true")
    value = F.col("value")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if whole_files:
        # For a small file this takes a fraction of the time of the text source.
        reader = reader.format("binaryFile").schema(WHOLE_FILE_SCHEMA)
        value = F.col("content").cast("string").alias("value")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select(value, F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified_at"))
