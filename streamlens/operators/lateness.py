"""Watermarks per arrival batch and on-time / late / dropped labels.

A batch holds the rows that arrived in one second. Its watermark ``W(b)`` is
the greatest event time among rows of *earlier* batches (none for the first).
A row whose window ends at ``e`` is on time when ``W(b)`` is none or below
``e``, late when ``e <= W(b) < e + lateness``, and dropped otherwise.

The watermark is an exclusive running maximum over batches. It is computed
from one aggregated row per batch, in blocks: a running maximum inside each
hour, then across the hours of a day, then across days. Every window function
sees at most a few thousand rows, and no step funnels the batches of the whole
history into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.windows import to_micros
from streamlens.session import written_table

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"

LATENESS = timedelta(seconds=20)

# Block sizes (in batch seconds) of the running-maximum levels: hours, then days.
BLOCK_FANOUTS = (3600, 24)

def arrival_batch(ts: Column) -> Column:
    """Batch number of an arrival timestamp: its whole second since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior",
                          fanouts: Sequence[int] = BLOCK_FANOUTS, _level: int = 0) -> DataFrame:
    """For a table with one row per ``order_col``, the maximum of ``value_col``
    over all rows with a smaller ``order_col`` (null for the first row)."""
    if not fanouts:
        # Top level: one row per block of the previous level (e.g. per day).
        w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(order_col, F.max(value_col).over(w).alias(out_col))
    block, within, before, bmax = (f"_blk{_level}", f"_within{_level}", f"_before{_level}", f"_bmax{_level}")
    blocked = df.select(order_col, value_col,
                        F.floor(F.col(order_col) / F.lit(fanouts[0])).cast("long").alias(block))
    w = Window.partitionBy(block).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = blocked.select(order_col, block, F.max(value_col).over(w).alias(within))
    blocks = blocked.groupBy(block).agg(F.max(value_col).alias(bmax))
    outer = exclusive_running_max(blocks, block, bmax, before, fanouts[1:], _level + 1)
    joined = inner.join(outer, block, "left")
    return joined.select(order_col, F.greatest(F.col(within), F.col(before)).alias(out_col))


def batch_watermarks(rows: DataFrame, batch_col: str = "batch", time_col: str = "event_time") -> DataFrame:
    """``(batch, watermark)`` for every batch holding rows: the greatest
    ``time_col`` of rows in earlier batches."""
    per_batch = rows.groupBy(batch_col).agg(F.max(time_col).alias("_batch_max"))
    # One row per arrival second, read by every level of the running maximum.
    per_batch = written_table(per_batch, "batch-times")
    return exclusive_running_max(per_batch, batch_col, "_batch_max", "watermark")


def status_of(window_start_col: Column, watermark: Column, size: timedelta,
              lateness: timedelta = LATENESS) -> Column:
    """Label from the window end ``e``: on time if ``W`` is none or below
    ``e``, late if ``e <= W < e + lateness``, else dropped."""
    end_us = F.unix_micros(window_start_col) + F.lit(to_micros(size))
    w_us = F.unix_micros(watermark)
    return (F.when(watermark.isNull() | (w_us < end_us), F.lit(ON_TIME))
            .when(w_us < end_us + F.lit(to_micros(lateness)), F.lit(LATE))
            .otherwise(F.lit(DROPPED)))


def label_rows(rows: DataFrame, size: timedelta, lateness: timedelta = LATENESS,
               batch_col: str = "batch", time_col: str = "event_time",
               start_col: str = "window_start") -> DataFrame:
    """Attach ``watermark`` and ``status`` to rows that already carry
    ``batch_col`` and ``start_col``. Watermarks come from a scan of the two time
    columns. They are written out first, so the planner knows how small
    they are and broadcasts them instead of shuffling the rows."""
    marks = written_table(batch_watermarks(rows, batch_col, time_col), "watermarks")
    joined = rows.join(marks, batch_col, "left")
    return joined.withColumn("status", status_of(F.col(start_col), F.col("watermark"), size, lateness))


def compare_lateness(labelled: DataFrame, options: Sequence[int], size: timedelta) -> DataFrame:
    """What each allowed lateness (whole seconds) would cost, from rows with ``watermark``:
    ``lateness_seconds, late, dropped, incomplete_results, late_panes``.

    How far the watermark is past a window's end says which options still accept a row, so the rows are read
    once for all options. Options given twice count once; without late rows all numbers are 0.
    """
    past = F.unix_micros("watermark") - F.unix_micros("window_start") - F.lit(to_micros(size))
    behind = (labelled.where(past >= 0).groupBy("location", "window_start", "batch")
              .agg(F.count("*").alias("n"), F.first(past).alias("past")))
    options = sorted(set(options))

    def late(seconds: int) -> Column:
        return F.col("past") < F.lit(seconds * 1_000_000)

    results = behind.groupBy("location", "window_start").agg(*[column for o in options for column in (
        F.sum(F.when(late(o), F.col("n")).otherwise(0)).alias(f"late_{o}"),
        F.sum(F.when(~late(o), F.col("n")).otherwise(0)).alias(f"dropped_{o}"), F.count_if(late(o)).alias(f"panes_{o}"))])
    total = results.agg(*[column for o in options for column in (
        F.sum(f"late_{o}").alias(f"late_{o}"), F.sum(f"dropped_{o}").alias(f"dropped_{o}"),
        F.count_if(F.col(f"dropped_{o}") > 0).alias(f"incomplete_{o}"), F.sum(f"panes_{o}").alias(f"panes_{o}"))])
    return total.select(F.inline(F.array(*[F.struct(
        F.lit(o).cast("long").alias("lateness_seconds"), *[F.coalesce(f"{column}_{o}", F.lit(0).cast("long")).alias(name) for column, name in (
            ("late", "late"), ("dropped", "dropped"), ("incomplete", "incomplete_results"), ("panes", "late_panes"))]) for o in options])))
