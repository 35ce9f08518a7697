"""Streaming text jobs: greeting review and running letter counts.

Both read new files of a folder with Spark's file source, which records every
path it has read in the checkpoint, so a restart neither repeats nor skips a
file.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.text import has_prefix, lower_text
from streamlens.operators.letters import count_letters
from streamlens.streaming import state
from streamlens.streaming.sources import text_files_stream


def _relative(path_col: str, root: str):
    """A file path relative to the watched folder (as a URI or a plain path)."""
    scheme = r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    plain = F.regexp_replace(F.col(path_col), scheme, "")
    prefix = (re.sub(scheme, "", root) if re.match(scheme, root) else os.path.abspath(root)).rstrip("/") + "/"
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)


def start_greeting_review_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                                 prefix: str = "hello", available_now: bool = False,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the lower-cased lines starting with ``prefix`` of every new file
    as JSON lines (text, one ``{"file_path", "line"}`` record per kept line).
    The file sink's log makes the output exactly-once across restarts."""
    lines = text_files_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    kept = (lines.select(_relative("file_path", input_dir).alias("file_path"),
                         lower_text(F.col("value")).alias("line"))
            .where(has_prefix(F.col("line"), prefix)))
    writer = (kept.writeStream.format("json").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_greeting_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed output of the greeting stream: ``(file_path, line)``."""
    return spark.read.schema("file_path string, line string").json(output_dir)


def start_letter_count_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                              available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the complete letter count of every file seen so far; after each
    micro-batch the result replaces ``output_dir/batch=<id>`` (the newest
    complete version is the current result).

    The state holds a row for each letter, so it is divided over no more partitions than there are cores:
    each one costs a task and a file in every micro-batch."""
    lines = text_files_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    counts = count_letters(lines, "value", map_distinct=False)

    written: list[int] = []

    def replace(result: DataFrame, batch_id: int) -> None:
        state.write_version(result, output_dir, batch_id)
        for old in {v for v in written if v < batch_id}:
            state.remove_version(spark, output_dir, old)
        written[:] = [batch_id]

    writer = (counts.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def read_letter_count_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest complete letter count written by the stream."""
    done = state.versions(spark, output_dir)
    if not done:
        return spark.createDataFrame([], "letter string, count long")
    return spark.read.schema("letter string, count long").parquet(os.path.join(output_dir, f"batch={done[-1]}"))
