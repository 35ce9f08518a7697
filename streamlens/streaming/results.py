"""A keyed table of window results, one row per location and window, kept current in place.

The table is divided by hour. Writing changed results rewrites the hours they lie in and no others,
so the cost follows the change, not the history. Each write adds ``batch=<n>/hour=<h>``
folders; the newest one of an hour is its content. A write that is repeated with the same number
replaces exactly what it wrote before, and readers never meet a half-written hour.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.statistics import WINDOW, windowed_statistics
from streamlens.session import written_table
from streamlens.streaming import state as versions

KEY = ["location", "window_start"]
RESULT_SCHEMA = ("location string, window_start timestamp, window_end timestamp, count long, "
                 "average_temperature int")


def _hour(start: Column) -> Column:
    """Hours since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(start) / F.lit(3_600_000_000)).cast("long")


def _newest_hours(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The current content of every hour, with ``batch`` and ``hour``; of writes numbered below ``before``."""
    done = [v for v in versions.versions(spark, root) if before is None or v < before]
    if not done:
        return spark.createDataFrame([], RESULT_SCHEMA + ", batch long, hour long")
    table = spark.read.schema(RESULT_SCHEMA + ", batch long, hour long").parquet(root).where(F.col("batch") <= done[-1])
    # Both columns are folder names, so this reads no data.
    newest = table.groupBy("hour").agg(F.max("batch").alias("batch"))
    return table.join(F.broadcast(newest), ["hour", "batch"], "left_semi")


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """The table as it is now."""
    return _newest_hours(spark, root).drop("batch", "hour")


def merge_results(spark: SparkSession, root: str, changed: DataFrame, number: int) -> list[int]:
    """Write ``changed`` (at most one row per location and window) over the rows of the same
    keys, as write ``number``; return the hours that it rewrote."""
    changed = changed.withColumn("hour", _hour(F.col("window_start"))).persist()
    try:
        # A micro-batch or a correction touches few hours, and never more than the table has.
        hours = sorted(row["hour"] for row in changed.select("hour").distinct().collect())
        kept = (_newest_hours(spark, root, number).where(F.col("hour").isin(hours)).drop("batch")
                .join(changed.select(*KEY), KEY, "left_anti"))
        (kept.unionByName(changed).repartition("hour").write.mode("overwrite").partitionBy("hour")
         .parquet(versions.version_path(root, number)))
    finally:
        changed.unpersist()
    return hours


def results_sink(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """A sink for the statistics stream that keeps the table current.

    Of each hour it leaves the content before the last one, which a repeated micro-batch
    starts from, and deletes what it wrote earlier.
    """
    written: dict[int, list[int]] = {}

    def write(changed: DataFrame, batch_id: int) -> None:
        for hour in merge_results(spark, root, changed, batch_id):
            mine = written.setdefault(hour, [])
            if batch_id not in mine:
                mine.append(batch_id)
            while len(mine) > 2:
                versions.remove_folder(spark, f"{versions.version_path(root, mine.pop(0))}/hour={hour}")
    return write


def correct_results(spark: SparkSession, root: str, readings: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Recount all readings and repair the results that lack some of them.

    Returns one row per repaired location and window: ``streamed_count`` and ``streamed_average`` as they
    were (null if the table had none), ``count`` and ``average_temperature`` as they are now. A second
    correction finds nothing and writes nothing.
    """
    streamed = read_results(spark, root).select(
        *KEY, F.col("count").alias("streamed_count"), F.col("average_temperature").alias("streamed_average"))
    full = windowed_statistics(readings, size)
    repaired = written_table(
        full.join(streamed, KEY, "left").where(~F.col("count").eqNullSafe(F.col("streamed_count")))
        .select(*KEY, "window_end", "streamed_count", "streamed_average", "count", "average_temperature"), "corrections")
    if not repaired.isEmpty():
        number = max(versions.versions(spark, root), default=-1) + 1
        merge_results(spark, root, repaired.drop("streamed_count", "streamed_average"), number)
    return repaired
