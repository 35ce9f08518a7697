"""Windowed statistics over a stream, with a watermark per arrival batch.

Semantics. A batch is one arrival second (or, for a folder watch, one
discovery). ``W(b)`` is the greatest event time in earlier batches. A row
whose window ends at ``e`` is on time if ``W(b)`` is none or below ``e``, late
if ``e <= W(b) < e + lateness``, else dropped. Spark's own watermark is
per micro-batch and filters on the row's timestamp, so this is implemented in
a ``foreachBatch`` processor:

1. Rows of the micro-batch are reduced to partials per (location, window,
   batch); the per-batch maxima give each batch's watermark, continuing the
   running maximum carried over from earlier micro-batches (the *clock*).
2. Labelled partials are merged into the open-window state by a full outer
   join on (location, window): on-time sums, the running total, the next pane
   index and whether the on-time pane was emitted.
3. Output depends on ``mode``: ``panes`` emits the on-time pane once the
   watermark passes the window end and one cumulative late pane per batch
   with late rows; ``final`` emits each window once, when the watermark
   passes its end plus the lateness (or the input ends); ``upsert`` emits the
   current result of every window that changed, for a keyed table to take in
   (see ``streamlens.streaming.results``).
4. Windows whose lateness has expired leave the state.

State, clock and sink are Parquet versions named by micro-batch id under the
job's folders, each written with overwrite, so a retried micro-batch rewrites
exactly what it wrote before (see ``streamlens.streaming.state``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.windows import to_micros, truncating_mean, window_end
from streamlens.operators.lateness import LATE, ON_TIME, status_of
from streamlens.session import fit_shuffles
from streamlens.streaming import state as versions
from streamlens.streaming.results import RESULT_SCHEMA

STATE_SCHEMA = ("location string, window_start timestamp, on_n long, on_s long, on_emitted boolean, "
                "tot_n long, tot_s long, next_pane int")
PANE_SCHEMA = ("location string, window_start timestamp, window_end timestamp, pane_index int, "
               "timing string, count long, average_temperature int")

MODES = ("panes", "final", "upsert")


# One row per location, window and arrival second, as summed before labelling.
PARTIAL_SCHEMA = "location string, window_start timestamp, batch long, n long, s long, mx timestamp"


def parquet_sink(root: str, run: int) -> Callable[[DataFrame, int], None]:
    """Append to a table, noting which run of the job wrote each row."""
    def write(df: DataFrame, batch_id: int) -> None:
        versions.write_version(df.withColumn("run", F.lit(run)), root, batch_id)
    return write


class PaneProcessor:
    """``foreachBatch`` function for per-location windowed statistics.

    The rows of one arrival second belong together, but may be spread over
    several micro-batches. With ``hold_newest`` the newest second is kept back
    until a later one appears or the input ends. Without it, every micro-batch must
    hold whole seconds.

    Input rows carry ``location, temperature, event_time, batch,
    window_start`` and are usable (no nulls)."""

    def __init__(self, spark: SparkSession, work_dir: str, sink: Callable[[DataFrame, int], None],
                 mode: str = "panes", size: timedelta = timedelta(seconds=10),
                 lateness: timedelta = timedelta(seconds=20), hold_newest: bool = True):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        self.spark = spark
        self.state_root = f"{work_dir.rstrip('/')}/state"
        self.clock_root = f"{work_dir.rstrip('/')}/clock"
        self.held_root = f"{work_dir.rstrip('/')}/held"
        self.hold_newest = hold_newest
        self.sink = sink
        self.mode = mode
        self.size = size
        self.lateness = lateness
        self._state_versions: set[int] | None = None
        self._clocks: dict[int, dict] | None = None
        self._written: list[int] = []

    # -- clock ------------------------------------------------------------
    # The clock is three numbers (the last batch seen, the greatest event
    # time before it and at it, as epoch micros): a small JSON file per
    # micro-batch, written and read through the Hadoop file system.
    def _read_clock(self, batch_id: int):
        if self._clocks is None:
            self._clocks = {v: versions.read_small_json(self.spark, self.clock_root, v)
                            for v in versions.versions(self.spark, self.clock_root)}
        earlier = [v for v in self._clocks if v < batch_id]
        return self._clocks[max(earlier)] if earlier else None

    def _write_clock(self, clock, batch_id: int) -> None:
        versions.write_small_json(self.spark, self.clock_root, batch_id, clock)
        self._clocks[batch_id] = clock

    @staticmethod
    def _carried(clock):
        """Watermark contribution of earlier micro-batches for a batch ``b``."""
        b = F.col("batch")
        if not clock:
            return F.lit(None).cast("long")
        before = F.lit(clock["max_before_last"]).cast("long")
        upto = F.greatest(before, F.lit(clock["max_at_last"]).cast("long"))
        return F.when(b > F.lit(clock["last_batch"]), upto).otherwise(before)

    @staticmethod
    def _advance(clock, summary):
        """The clock after this micro-batch, from its newest batch: the batch,
        its watermark (the greatest event time before it) and its own maximum."""
        if summary is None or summary["batch"] is None:
            return clock
        last, before, at = summary["batch"], summary["watermark"], summary["mx"]
        if clock and clock["last_batch"] is not None:
            if last < clock["last_batch"]:
                return clock
            if last == clock["last_batch"]:
                before = clock["max_before_last"]
                at = max(v for v in (clock["max_at_last"], at) if v is not None)
        return {"last_batch": last, "max_before_last": before, "max_at_last": at}

    # -- one micro-batch ----------------------------------------------------
    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        fit_shuffles(rows)
        self._read_clock(batch_id)
        if any(clock.get("ended") for clock in self._clocks.values()):
            raise RuntimeError("the input of this stream has ended; start it anew with another checkpoint folder")
        arrived = (rows.groupBy("location", "window_start", "batch")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("temperature").cast("long")).alias("s"),
                        F.max("event_time").alias("mx")))
        if not self.hold_newest:
            self._process(arrived, batch_id)
            return
        earlier = [v for v in versions.versions(self.spark, self.held_root) if v < batch_id]
        held = versions.read_version(self.spark, self.held_root, earlier[-1] if earlier else None, PARTIAL_SCHEMA)
        known = (arrived.unionByName(held).groupBy("location", "window_start", "batch")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("mx").alias("mx"))).persist()
        try:
            newest = known.agg(F.max("batch")).first()[0]
            self._process(known.where(F.col("batch") < F.lit(newest)), batch_id)
            versions.write_version(known.where(F.col("batch") == F.lit(newest)), self.held_root, batch_id)
        finally:
            known.unpersist()

    def _process(self, partials: DataFrame, batch_id: int) -> None:
        partials = partials.persist()
        try:
            clock = self._read_clock(batch_id)
            per_batch = partials.groupBy("batch").agg(F.max(F.unix_micros(F.col("mx"))).alias("mx"))
            # One row per arrival second of this micro-batch: bounded by the
            # trigger (interval, maxFilesPerTrigger), so one ordered window
            # suffices here; whole histories use the blocked running maximum.
            earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
            marks = per_batch.select(
                "batch", "mx", F.greatest(F.max("mx").over(earlier), self._carried(clock)).alias("watermark")
            ).persist()
            summary = marks.agg(F.max_by(F.struct("batch", "watermark", "mx"), "batch").alias("r")).collect()[0]["r"]
            new_clock = self._advance(clock, summary)
            labelled = (partials.join(marks.select("batch", F.timestamp_micros("watermark").alias("watermark")),
                                      "batch", "left")
                        .withColumn("status", status_of(F.col("window_start"), F.col("watermark"),
                                                        self.size, self.lateness)))
            if new_clock:
                w_next = max(v for v in (new_clock["max_before_last"], new_clock["max_at_last"]) if v is not None)
                w_col = F.timestamp_micros(F.lit(w_next))
            else:
                w_col = F.lit(None).cast("timestamp")
            self._merge_and_emit(labelled, batch_id, w_col)
            self._write_clock(new_clock or {}, batch_id)
            self._prune(batch_id)
            marks.unpersist()
        finally:
            partials.unpersist()

    def _merge_and_emit(self, labelled: DataFrame, batch_id: int, w_next) -> None:
        """Merge labelled partials into the open-window state with one
        shuffle: state rows, on-time partials and late partials are unioned
        and a window over (location, window) gives every group's totals and
        the running sums of its late panes; a grouping on the same keys
        (no further exchange) gives the new state."""
        key = ["location", "window_start"]
        old = self._read_state(batch_id)
        zero, no = F.lit(0).cast("long"), F.lit(False)
        state_rows = old.select(
            *key, F.lit(0).alias("kind"), F.lit(None).cast("long").alias("batch"), "on_n", "on_s",
            F.col("tot_n").alias("all_n"), F.col("tot_s").alias("all_s"), F.col("on_emitted").alias("emitted"),
            "next_pane", F.lit(0).alias("is_late"))
        on_rows = labelled.where(F.col("status") == ON_TIME).select(
            *key, F.lit(1).alias("kind"), F.lit(None).cast("long").alias("batch"), F.col("n").alias("on_n"),
            F.col("s").alias("on_s"), F.col("n").alias("all_n"), F.col("s").alias("all_s"), no.alias("emitted"),
            F.lit(0).alias("next_pane"), F.lit(0).alias("is_late"))
        late_rows = labelled.where(F.col("status") == LATE).select(
            *key, F.lit(2).alias("kind"), "batch", zero.alias("on_n"), zero.alias("on_s"),
            F.col("n").alias("all_n"), F.col("s").alias("all_s"), no.alias("emitted"),
            F.lit(0).alias("next_pane"), F.lit(1).alias("is_late"))
        # The first table's session plans them all: that of the micro-batch, which fits its shuffles.
        rows = on_rows.unionByName(late_rows).unionByName(state_rows)

        group = Window.partitionBy(*key)
        running = Window.partitionBy(*key).orderBy("kind", "batch").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        end_us = F.unix_micros(F.col("window_start")) + F.lit(to_micros(self.size))
        w_us = F.unix_micros(w_next)
        g_on_n = F.sum("on_n").over(group)
        was_emitted = F.max(F.col("emitted").cast("int")).over(group) == 1
        closed = F.coalesce(w_us >= end_us, F.lit(False))
        windowed = rows.select(
            *key, "kind", "batch", "all_n", "all_s", "is_late",
            g_on_n.alias("g_on_n"), F.sum("on_s").over(group).alias("g_on_s"),
            was_emitted.alias("was_emitted"), F.max("next_pane").over(group).alias("g_next"),
            (~was_emitted & (g_on_n > 0) & closed).alias("emit_on"),
            F.coalesce(w_us >= end_us + F.lit(to_micros(self.lateness)), F.lit(False)).alias("expire"),
            F.sum("all_n").over(running).alias("cum_n"), F.sum("all_s").over(running).alias("cum_s"),
            F.sum("is_late").over(running).alias("late_rank")).persist()
        try:
            groups = windowed.groupBy(*key).agg(
                F.first("g_on_n").alias("on_n"), F.first("g_on_s").alias("on_s"),
                F.first("was_emitted").alias("was_emitted"), F.first("g_next").alias("next_pane"),
                F.first("emit_on").alias("emit_on"), F.first("expire").alias("expire"),
                F.sum("all_n").alias("tot_n"), F.sum("all_s").alias("tot_s"),
                F.sum("is_late").cast("int").alias("late_steps"),
                F.max((F.col("kind") > 0).cast("int")).alias("changed"))
            self.sink(self._output(windowed, groups), batch_id)
            new_state = groups.where(~F.col("expire")).select(
                *key, "on_n", "on_s", (F.col("was_emitted") | F.col("emit_on")).alias("on_emitted"),
                "tot_n", "tot_s",
                (F.col("next_pane") + F.col("emit_on").cast("int") + F.col("late_steps")).cast("int")
                .alias("next_pane"))
            versions.write_version(new_state, self.state_root, batch_id)
            self._state_versions.add(batch_id)
        finally:
            windowed.unpersist()

    def _prune(self, batch_id: int) -> None:
        """Keep the two newest state and clock versions; delete older ones
        that this processor wrote during this run."""
        self._written.append(batch_id)
        keep = sorted(set(self._written))[-2:]
        for v in sorted(set(self._written)):
            if v not in keep and v < batch_id:
                versions.remove_version(self.spark, self.state_root, v)
                versions.remove_version(self.spark, self.clock_root, v)
                versions.remove_version(self.spark, self.held_root, v)
                self._state_versions.discard(v)
                self._clocks.pop(v, None)
        self._written = keep

    def _read_state(self, batch_id: int) -> DataFrame:
        if self._state_versions is None:
            self._state_versions = set(versions.versions(self.spark, self.state_root))
        earlier = [v for v in self._state_versions if v < batch_id]
        return versions.read_version(self.spark, self.state_root, max(earlier) if earlier else None, STATE_SCHEMA)

    def _output(self, windowed: DataFrame, groups: DataFrame) -> DataFrame:
        key = ["location", "window_start"]
        mean = truncating_mean
        end = window_end(F.col("window_start"), self.size).alias("window_end")
        if self.mode == "final":
            done = groups.where(F.col("expire") & (F.col("tot_n") > 0))
            return done.select(*key, end, F.col("tot_n").alias("count"),
                               mean(F.col("tot_s"), F.col("tot_n")).alias("average_temperature"))
        if self.mode == "upsert":
            changed = groups.where(F.col("changed") == 1)
            return changed.select(*key, end, F.col("tot_n").alias("count"),
                                  mean(F.col("tot_s"), F.col("tot_n")).alias("average_temperature"))
        on_time = groups.where(F.col("emit_on")).select(
            *key, end, F.col("next_pane").cast("int").alias("pane_index"), F.lit(ON_TIME).alias("timing"),
            F.col("on_n").alias("count"), mean(F.col("on_s"), F.col("on_n")).alias("average_temperature"))
        late = windowed.where(F.col("kind") == 2).select(
            *key, end,
            (F.col("g_next") + F.col("emit_on").cast("int") + F.col("late_rank") - 1).cast("int").alias("pane_index"),
            F.lit(LATE).alias("timing"), F.col("cum_n").alias("count"),
            mean(F.col("cum_s"), F.col("cum_n")).alias("average_temperature"))
        return on_time.unionByName(late)

    # -- end of input ---------------------------------------------------------
    def finish(self) -> int | None:
        """The input has ended: the watermark becomes infinite, so pending
        on-time panes (``panes``) or all open windows (``final``) are emitted.
        The arrival second held back is processed first. The checkpoint is then
        marked as ended: nothing written can change, and running this again does
        nothing."""
        done = versions.versions(self.spark, self.state_root)
        if not done:
            return None
        last = done[-1]
        self._read_clock(last + 1)
        if any(clock.get("ended") for clock in self._clocks.values()):
            return last
        held = versions.versions(self.spark, self.held_root)
        if held:
            last = held[-1] + 1
            self._process(versions.read_version(self.spark, self.held_root, held[-1], PARTIAL_SCHEMA), last)
        state = versions.read_version(self.spark, self.state_root, last, STATE_SCHEMA)
        end = window_end(F.col("window_start"), self.size)
        if self.mode == "panes":
            out = state.where(~F.col("on_emitted") & (F.col("on_n") > 0)).select(
                "location", "window_start", end.alias("window_end"), F.col("next_pane").alias("pane_index"),
                F.lit(ON_TIME).alias("timing"), F.col("on_n").alias("count"),
                truncating_mean(F.col("on_s"), F.col("on_n")).alias("average_temperature"))
        elif self.mode == "final":
            out = state.where(F.col("tot_n") > 0).select(
                "location", "window_start", end.alias("window_end"), F.col("tot_n").alias("count"),
                truncating_mean(F.col("tot_s"), F.col("tot_n")).alias("average_temperature"))
        else:
            out = self.spark.createDataFrame([], RESULT_SCHEMA)
        self.sink(out, last + 1)
        versions.write_version(self.spark.createDataFrame([], STATE_SCHEMA), self.state_root, last + 1)
        self._write_clock({"ended": True}, last + 1)
        return last + 1
