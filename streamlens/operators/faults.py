"""Readings of faulty sensors: kept out of the statistics, set aside, and their effect shown."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.windows import truncating_mean, window_end, window_start
from streamlens.operators.statistics import WINDOW, usable_rows

# The temperatures that a working sensor can report, in degrees.
LOWEST, HIGHEST = -30, 50


def without_faults(readings: DataFrame, statistics_dir: str, quarantine_dir: str, lowest: int = LOWEST,
                   highest: int = HIGHEST, size: timedelta = WINDOW) -> DataFrame:
    """Write the window statistics of all plausible readings, and every fault with all its columns.

    Returns the windows with at least one fault: ``location, window_start, window_end, faults, count,
    average_temperature, plausible_average``, the first mean over all readings, the second without the faults.
    """
    usable = usable_rows(readings)
    fault = ~F.col("temperature").between(lowest, highest)
    usable.where(fault).write.parquet(quarantine_dir)
    value = F.col("temperature").cast("long")
    start = window_start(F.col("event_time"), size).alias("window_start")
    sums = usable.groupBy("location", start).agg(
        F.count_if(fault).alias("faults"), F.count("*").alias("count"), F.sum(value).alias("total"),
        F.coalesce(F.sum(F.when(~fault, value)), F.lit(0)).alias("plausible_total"))
    plausible = F.col("count") - F.col("faults")
    sums.withColumn("plausible_average", F.when(plausible > 0, truncating_mean(F.col("plausible_total"), F.greatest(plausible, F.lit(1))))) \
        .withColumn("average_temperature", truncating_mean(F.col("total"), F.col("count"))) \
        .withColumn("window_end", window_end(F.col("window_start"), size)).drop("total", "plausible_total").write.parquet(statistics_dir)
    written = readings.sparkSession.read.parquet(statistics_dir)
    return written.where("faults > 0").select("location", "window_start", "window_end", "faults", "count", "average_temperature",
                                              "plausible_average")


def plausible_statistics(written: DataFrame) -> DataFrame:
    """The statistics without faults, from the table that :func:`without_faults` has written."""
    return written.where(F.col("count") > F.col("faults")).select(
        "location", "window_start", "window_end", (F.col("count") - F.col("faults")).alias("count"),
        F.col("plausible_average").alias("average_temperature"))
