"""Greeting review: lower-case message lines and keep those with a prefix."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import has_prefix, lower_text
from streamlens.functions.windows import window_end, window_start

DEFAULT_PREFIX = "hello"


def lower_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every row with its line lower-cased."""
    return df.select(*keep, lower_text(F.col(line_col)).alias(line_col))


def prefix_lines(df: DataFrame, prefix: str = DEFAULT_PREFIX, line_col: str = "line",
                 keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rows whose raw line starts with ``prefix``, unchanged."""
    return df.where(has_prefix(F.col(line_col), prefix)).select(*keep, line_col)


def review_greetings(df: DataFrame, prefix: str = DEFAULT_PREFIX, line_col: str = "line",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lower-case each line and keep those starting with ``prefix``
    (no trimming, no word boundary; duplicates stay)."""
    lowered = lower_lines(df, line_col, keep)
    return lowered.where(has_prefix(F.col(line_col), prefix))


def greeting_frequencies(df: DataFrame, prefix: str = DEFAULT_PREFIX, line_col: str = "line") -> DataFrame:
    kept = review_greetings(df, prefix, line_col, keep=())
    return kept.groupBy(line_col).agg(F.count(F.lit(1)).alias("count"))


def _kept_flag(df: DataFrame, prefix: str, line_col: str):
    return has_prefix(lower_text(F.col(line_col)), prefix).cast("long")


def greeting_counts_per_file(df: DataFrame, prefix: str = DEFAULT_PREFIX, line_col: str = "line",
                             file_col: str = "file_path") -> DataFrame:
    """Per file: its line count and how many lines the greeting filter keeps."""
    return (df.groupBy(file_col)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(_kept_flag(df, prefix, line_col)).alias("kept")))


def greeting_counts_per_window(df: DataFrame, size: timedelta = timedelta(minutes=10),
                               prefix: str = DEFAULT_PREFIX, line_col: str = "line",
                               time_col: str = "modified_at") -> DataFrame:
    """Per epoch-aligned window of ``time_col``: line count and kept count."""
    start = window_start(F.col(time_col), size)
    counts = (df.groupBy(start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(_kept_flag(df, prefix, line_col)).alias("kept")))
    return counts.select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                         "lines", "kept")
