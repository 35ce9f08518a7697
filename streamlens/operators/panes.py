"""Pane history: on-time and cumulative late results per key and window.

Per key and window, an ``on_time`` pane covers the on-time rows (if any);
then every arrival batch holding late rows of that window adds a ``late``
pane over all on-time and late rows so far. Dropped rows never count.
``pane_index`` numbers a group's panes from 0.

Rows are labelled where they are, then reduced to one partial (count, sum)
per key, window and arrival batch, so only partials are shuffled. Panes are running sums over a window partitioned by key and window,
whose groups hold one row per batch with late data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.windows import truncating_mean, window_end, window_start
from streamlens.operators.lateness import (DROPPED, LATE, LATENESS, ON_TIME, arrival_batch,
                                           label_rows)
from streamlens.operators.statistics import WINDOW, usable_rows

PANE_COLUMNS = ["location", "window_start", "window_end", "pane_index", "timing", "count",
                "average_temperature"]


def prepare_arrivals(df: DataFrame, key: str = "location", value: str = "temperature",
                     time_col: str = "event_time", arrival_col: str = "arrival_time",
                     size: timedelta = WINDOW) -> DataFrame:
    """Usable rows with ``batch`` (arrival second) and ``window_start``."""
    rows = usable_rows(df, key, value, time_col)
    return rows.select(F.col(key).alias("location"), F.col(value).alias("temperature"),
                       F.col(time_col).alias("event_time"),
                       arrival_batch(F.col(arrival_col)).alias("batch"),
                       window_start(F.col(time_col), size).alias("window_start"))


def pane_history(df: DataFrame, size: timedelta = WINDOW, lateness: timedelta = LATENESS,
                 arrival_col: str = "arrival_time", time_col: str = "event_time") -> DataFrame:
    """Every pane a streaming run over ``df`` in arrival order emits, computed in batch."""
    arrivals = label_rows(prepare_arrivals(df, time_col=time_col, arrival_col=arrival_col, size=size), size, lateness)
    # One step per pane: all on-time rows together (null), then each batch with late ones.
    step = F.when(F.col("status") == LATE, F.col("batch"))
    steps = (arrivals.where(F.col("status") != DROPPED).groupBy("location", "window_start", step.alias("step"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("temperature").cast("long")).alias("s")))
    order = Window.partitionBy("location", "window_start").orderBy(F.col("step").asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    panes = steps.select(
        "location", "window_start",
        (F.row_number().over(order) - 1).cast("int").alias("pane_index"),
        F.when(F.col("step").isNull(), F.lit(ON_TIME)).otherwise(F.lit(LATE)).alias("timing"),
        F.sum("n").over(running).alias("count"),
        F.sum("s").over(running).alias("_sum"))
    return panes.select("location", "window_start", window_end(F.col("window_start"), size).alias("window_end"),
                        "pane_index", "timing", "count",
                        truncating_mean(F.col("_sum"), F.col("count")).alias("average_temperature"))


def pane_revisions(panes: DataFrame) -> DataFrame:
    """Windows with at least one late pane: on-time result, final result and the number of late panes."""
    is_on = F.col("timing") == ON_TIME
    agg = panes.groupBy("location", "window_start").agg(
        F.max(F.when(is_on, F.col("count"))).alias("on_time_count"),
        F.max(F.when(is_on, F.col("average_temperature"))).alias("on_time_average"),
        F.max_by("count", "pane_index").alias("final_count"),
        F.max_by("average_temperature", "pane_index").alias("final_average"),
        F.sum((~is_on).cast("int")).cast("int").alias("late_panes"))
    return agg.where(F.col("late_panes") > 0)


def final_results(panes: DataFrame) -> DataFrame:
    """The last pane of each group: its result once nothing more can change it."""
    last = panes.groupBy("location", "window_start").agg(
        F.max_by(F.struct("window_end", "count", "average_temperature"), "pane_index").alias("r"))
    return last.select("location", "window_start", "r.window_end", "r.count", "r.average_temperature")
