"""Batch jobs from text files to text files.

Every job takes its input and output locations as required arguments. They
read files with Spark's text source, so input may be any number of files of
any size, and write sharded text output. Output locations must not exist
yet: a job never deletes what it did not write.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import format_letter_count, has_prefix, lower_text
from streamlens.functions.weather import format_statistics
from streamlens.operators.letters import count_letters
from streamlens.operators.measurements import WEATHER_FILE_NAME, parse_with_quarantine
from streamlens.operators.statistics import windowed_statistics
from streamlens.session import scratch_dir
from streamlens.sources.text_files import read_lines, read_numbered_lines, write_lines

WEATHER_GLOB = "weather-input-*.txt"


def greeting_review_job(spark: SparkSession, input_path: str, output_path: str,
                        prefix: str = "hello") -> DataFrame:
    """Lower-case every line of the files under ``input_path``, keep the
    lines starting with ``prefix`` and write them to ``output_path``.
    Returns the written output, read back."""
    lines = read_lines(spark, input_path)
    lowered = lines.select(lower_text(F.col("value")).alias("value"))
    write_lines(lowered.where(has_prefix(F.col("value"), prefix)), output_path)
    return spark.read.text(output_path).select(F.col("value").alias("line"))


def letter_count_job(spark: SparkSession, input_paths: str | list[str], output_path: str) -> DataFrame:
    """Count every letter of the text files case-insensitively and write one
    ``(L,n)`` line per letter. Returns the written lines, read back."""
    lines = read_lines(spark, input_paths)
    counts = count_letters(lines, "value")
    formatted = counts.select(format_letter_count(F.col("letter"), F.col("count")).alias("value"))
    # The result has one row per distinct letter: a handful of output files suffice.
    write_lines(formatted.coalesce(1), output_path)
    return spark.read.text(output_path).select(F.col("value").alias("line"))


def weather_statistics_batch_job(spark: SparkSession, folder: str, output_path: str,
                                 quarantine_path: str, size: timedelta = timedelta(seconds=10)) -> DataFrame:
    """Statistics of every weather file the folder holds now.

    Only names matching ``weather-input-*.txt`` are read; each line takes its
    file's modification time as event time. Bad lines go to
    ``quarantine_path`` (Parquet: path, line number, text, reason). The
    statistics are written as Parquet under ``output_path/statistics`` and as
    ``location,count,mean`` text lines under ``output_path/lines``; the
    returned DataFrame reads the Parquet copy back.
    """
    lines = read_numbered_lines(spark, folder, WEATHER_GLOB)
    lines = lines.where(F.col("file_name").rlike(WEATHER_FILE_NAME))
    good, bad = parse_with_quarantine(lines, scratch_dir(spark, "parsed-files"), ("file_path", "line_no", "modified_at"))
    bad.select("file_path", "line_no", "line", "reason").write.mode("errorifexists").parquet(quarantine_path)
    good = good.withColumnRenamed("modified_at", "event_time")
    stats = windowed_statistics(good, size)
    stats = stats.withColumn("line", format_statistics(F.col("location"), F.col("count"),
                                                       F.col("average_temperature")))
    stats_path = os.path.join(output_path, "statistics")
    stats.write.mode("errorifexists").parquet(stats_path)
    written = spark.read.parquet(stats_path)
    write_lines(written, os.path.join(output_path, "lines"), "line")
    return written
