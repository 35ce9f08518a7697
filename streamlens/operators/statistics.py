"""Per-key count and truncated mean, over all time or per event-time window.

All statistics merge exact 64-bit partial sums and counts (Spark plans a
partial aggregate before the shuffle), never partial means, so a hot key only
costs one partial row per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.weather import format_statistics
from streamlens.functions.windows import truncating_mean, window_end, window_start

WINDOW = timedelta(seconds=10)


def usable_rows(df: DataFrame, key: str = "location", value: str = "temperature",
                time_col: str | None = "event_time") -> DataFrame:
    """Rows that can be aggregated: key, value (and event time, if given) present."""
    cond = F.col(key).isNotNull() & F.col(value).isNotNull()
    if time_col:
        cond = cond & F.col(time_col).isNotNull()
    return df.where(cond)


def _stats(value: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("count"), F.sum(F.col(value).cast("long")).alias("_sum")]


def keyed_statistics(df: DataFrame, key: str = "location", value: str = "temperature") -> DataFrame:
    """``(key, count, average_temperature)`` over every row with key and value."""
    agg = usable_rows(df, key, value, None).groupBy(key).agg(*_stats(value))
    return agg.select(key, "count", truncating_mean(F.col("_sum"), F.col("count")).alias("average_temperature"))


def windowed_statistics(df: DataFrame, size: timedelta = WINDOW, key: str = "location",
                        value: str = "temperature", time_col: str = "event_time") -> DataFrame:
    """``(key, window_start, window_end, count, average_temperature)`` per
    epoch-aligned half-open window of ``size``; bounded input, nothing is late."""
    rows = usable_rows(df, key, value, time_col)
    agg = rows.groupBy(key, window_start(F.col(time_col), size).alias("window_start")).agg(*_stats(value))
    return agg.select(key, "window_start", window_end(F.col("window_start"), size).alias("window_end"),
                      "count", truncating_mean(F.col("_sum"), F.col("count")).alias("average_temperature"))


def statistics_lines(stats: DataFrame, key: str = "location") -> DataFrame:
    """Add ``line = 'location,count,mean'`` to a statistics table."""
    return stats.withColumn("line", format_statistics(F.col(key), F.col("count"), F.col("average_temperature")))


def count_per_key(df: DataFrame, key: str = "location") -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def tag_windows(df: DataFrame, size: timedelta = WINDOW, time_col: str = "event_time",
                keep: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """Each row with an event time, tagged with its window bounds."""
    start = window_start(F.col(time_col), size)
    return (df.where(F.col(time_col).isNotNull())
            .select(*keep, time_col, start.alias("window_start"))
            .withColumn("window_end", window_end(F.col("window_start"), size)))
