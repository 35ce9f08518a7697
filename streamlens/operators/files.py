"""Which landed files a folder watch reads, and the lines it reads from them.

Files are identified by path. A path is read once, at its first arrival;
re-uploads of the same path are ignored, copies under new names are new files.
Only names matching ``weather-input-*.txt`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.measurements import is_weather_file


def file_arrivals(lines: DataFrame, path_col: str = "file_path", arrived_col: str = "arrived_at",
                  modified_col: str = "modified_at") -> DataFrame:
    """One row per arrival (path, arrived_at) of a matching file, with its line count."""
    named = lines.where(is_weather_file(path_col))
    return (named.groupBy(path_col, arrived_col)
            .agg(F.min(modified_col).alias(modified_col), F.count(F.lit(1)).alias("lines")))


def first_arrivals(lines: DataFrame, path_col: str = "file_path", arrived_col: str = "arrived_at",
                   modified_col: str = "modified_at") -> DataFrame:
    """The arrival at which each matching path is read: its earliest."""
    arrivals = file_arrivals(lines, path_col, arrived_col, modified_col)
    # min / min_by over fixed-width columns keep this a hash aggregate.
    return arrivals.groupBy(path_col).agg(
        F.min(arrived_col).alias(arrived_col), F.min_by(modified_col, arrived_col).alias(modified_col),
        F.min_by("lines", arrived_col).alias("lines"))


def lines_of(lines: DataFrame, arrivals: DataFrame, path_col: str = "file_path",
             arrived_col: str = "arrived_at") -> DataFrame:
    """The lines of the chosen arrivals (a semi join on path and arrival time)."""
    return lines.join(arrivals.select(path_col, arrived_col), [path_col, arrived_col], "left_semi")


def copied_files(lines: DataFrame) -> DataFrame:
    """``file_path, original_path, arrived_at, lines``: files that hold the lines of an earlier one.

    ``lines`` are all lines (``file_path, line_no, line, arrived_at``) of files that arrived once. The original of
    equal files is the first to arrive, then the one whose path comes first. Contents are compared
    by two sums of 64-bit hashes, so that no task holds a whole file.
    """
    def digest(*columns: str) -> Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))

    files = lines.groupBy("file_path", "arrived_at").agg(
        F.count("*").alias("lines"), digest("line_no", "line").alias("a"), digest("line", "line_no").alias("b"))
    same = ["lines", "a", "b"]
    originals = files.groupBy(*same).agg(F.min(F.struct("arrived_at", "file_path")).alias("original"))
    return (files.join(originals, same).where(F.col("file_path") != F.col("original.file_path"))
            .select("file_path", F.col("original.file_path").alias("original_path"), "arrived_at", "lines"))
