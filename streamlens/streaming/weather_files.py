"""Folder-watching weather statistics job.

Polls a landing folder for ``weather-input-*.txt`` files, reads each path
once (the file source remembers read paths in its checkpoint), takes a file's
modification time as the event time of its lines, quarantines bad lines and
writes on-time and cumulative late panes of per-location 10 s window
statistics as ``location,count,mean`` text lines, at most two shard files per
window and pane. Each micro-batch (one discovery of new files) is one arrival
batch for the watermark. A log lists every file that was read, when and by which run.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.weather import format_statistics
from streamlens.functions.windows import window_end, window_start
from streamlens.operators.lateness import LATE, ON_TIME, arrival_batch
from streamlens.operators.measurements import WEATHER_FILE_NAME, with_parsed
from streamlens.session import expect_small_files, fit_shuffles
from streamlens.sources.text_files import numbered_lines, split_numbered_lines
from streamlens.streaming.panes import PANE_SCHEMA, PaneProcessor
from streamlens.streaming.sources import text_files_stream
from streamlens.streaming.state import read_version, start_run, versions, write_version

WINDOW = timedelta(seconds=10)
LATENESS = timedelta(seconds=20)


def write_pane_files(panes: DataFrame, out_dir: str) -> None:
    """Write pane lines as text, at most two files per window and pane index:
    shard 0 for on-time panes and shard 1 for late ones.

    Files of the windows and pane indexes in ``panes`` are replaced whole;
    others stay. The output is many small files, so the write is spread over the
    session's default parallelism with an explicit partition count (a plain
    ``repartition(cols)`` would let adaptive execution coalesce it into one
    writing task)."""
    parts = ["window_start_ms", "pane_index", "shard"]
    lines = panes.select(
        F.unix_millis(F.col("window_start")).alias("window_start_ms"), "pane_index",
        (F.col("timing") == LATE).cast("int").alias("shard"),
        format_statistics(F.col("location"), F.col("count"), F.col("average_temperature")).alias("value"))
    writers = panes.sparkSession.sparkContext.defaultParallelism
    (lines.repartition(writers, *parts).sortWithinPartitions(*parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).text(out_dir))


def read_pane_files(spark: SparkSession, root: str, size: timedelta = WINDOW) -> DataFrame:
    """Every written pane line with its window, pane index, timing and shard."""
    expect_small_files(spark)
    df = spark.read.schema("value string, window_start_ms long, pane_index int, shard int").text(root)
    start = F.timestamp_millis(F.col("window_start_ms"))
    return df.select(start.alias("window_start"), window_end(start, size).alias("window_end"), "pane_index",
                     F.when(F.col("shard") == 1, LATE).otherwise(ON_TIME).alias("timing"), "shard",
                     F.col("value").alias("line"))


FILE_LOG_SCHEMA = "file_path string, arrived_at timestamp, modified_at timestamp, lines long, run int"


class FileLog:
    """Lists the files that a watch of ``landing_dir`` has read, with their paths below it. Files of no bytes are left out.

    ``arrivals`` (``file_path, arrived_at``) says when each file was discovered, for landing folders
    that are replayed; a file that it lacks fails the job. Without it, files are discovered when read.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, log_dir: str, run: int, arrivals: DataFrame | None = None):
        self.root = spark._jvm.org.apache.hadoop.fs.Path(landing_dir).toUri().getPath().rstrip("/") + "/"
        self.log_dir, self.run, self.arrivals = log_dir, run, arrivals

    def discovered(self, files: DataFrame) -> DataFrame:
        """The weather files among ``files``, with their paths below the landing folder and ``arrived_at``."""
        fit_shuffles(files)
        below = F.substring_index(F.col("file_path"), self.root, -1)
        files = files.where(F.col("file_name").rlike(WEATHER_FILE_NAME)).withColumn("file_path", below)
        if self.arrivals is None:
            return files.withColumn("arrived_at", F.current_timestamp())
        unknown = F.raise_error(F.concat(F.lit("no arrival time is known for "), F.col("file_path")))
        return (files.join(self.arrivals.select("file_path", "arrived_at"), "file_path", "left")
                .withColumn("arrived_at", F.coalesce("arrived_at", unknown)))

    def write(self, discovered: DataFrame, batch_id: int) -> None:
        lines = F.size(split_numbered_lines(F.col("value"))).cast("long").alias("lines")
        write_version(discovered.select("file_path", "arrived_at", "modified_at", lines, F.lit(self.run).alias("run")),
                      self.log_dir, batch_id)


def read_file_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every file read so far, once: ``file_path, arrived_at, modified_at, lines, run``."""
    if not versions(spark, log_dir):
        return spark.createDataFrame([], FILE_LOG_SCHEMA)
    return spark.read.schema(FILE_LOG_SCHEMA + ", batch long").parquet(log_dir).drop("batch")


class WeatherFileBatch:
    """``foreachBatch`` step: log the files, parse, quarantine, then run the pane processor.

    If the log knows when files arrived, one micro-batch can cover many arrival seconds;
    otherwise all files of a micro-batch arrived together."""

    def __init__(self, spark: SparkSession, log: FileLog, output_dir: str, quarantine_dir: str, work_dir: str,
                 size: timedelta = WINDOW, lateness: timedelta = LATENESS):
        self.log = log
        self.output_dir = output_dir
        self.quarantine_dir = quarantine_dir
        self.recorded_dir = os.path.join(work_dir, "recorded")
        self.processor = PaneProcessor(spark, work_dir, self._write_panes, "panes", size, lateness,
                                       hold_newest=log.arrivals is not None)
        self.size = size

    def _write_panes(self, panes: DataFrame, batch_id: int) -> None:
        """Record the panes, then rewrite the files of every window and pane index they touch."""
        write_version(panes, self.recorded_dir, batch_id)
        spark = panes.sparkSession
        touched = read_version(spark, self.recorded_dir, batch_id, PANE_SCHEMA).select("window_start", "pane_index").distinct()
        recorded = spark.read.schema(PANE_SCHEMA + ", batch long").parquet(self.recorded_dir).where(F.col("batch") <= batch_id)
        write_pane_files(recorded.join(touched, ["window_start", "pane_index"], "left_semi"), self.output_dir)

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        files = self.log.discovered(files)
        self.log.write(files, batch_id)
        arrival = F.lit(batch_id).cast("long") if self.log.arrivals is None else arrival_batch(F.col("arrived_at"))
        files = files.withColumn("arrival", arrival)
        lines = numbered_lines(files, "value", ("file_path", "modified_at", "arrival"))
        parsed = with_parsed(lines, "line").persist()
        try:
            (parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(os.path.join(self.quarantine_dir, f"batch={batch_id}")))
            good = parsed.where(F.col("reason").isNull()).select(
                "location", "temperature", F.col("modified_at").alias("event_time"),
                F.col("arrival").alias("batch"),
                window_start(F.col("modified_at"), self.size).alias("window_start"))
            self.processor(good, batch_id)
        finally:
            parsed.unpersist()


def _watch(spark: SparkSession, landing_dir: str, step: Callable[[DataFrame, int], None], checkpoint_dir: str, poll: str,
           available_now: bool) -> StreamingQuery:
    files = text_files_stream(spark, landing_dir, glob="weather-input-*.txt", whole_files=True)
    writer = files.writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(checkpoint_dir, "source"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
    return writer.start()


def start_file_watch(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str, poll: str = "1 second",
                     available_now: bool = False, arrivals: DataFrame | None = None) -> StreamingQuery:
    """Watch a folder for weather files and do nothing but log them, each path once."""
    log = FileLog(spark, landing_dir, log_dir, start_run(spark, os.path.join(checkpoint_dir, "runs")), arrivals)
    return _watch(spark, landing_dir, lambda files, batch_id: log.write(log.discovered(files), batch_id), checkpoint_dir, poll, available_now)


def start_weather_file_job(spark: SparkSession, landing_dir: str, output_dir: str, quarantine_dir: str,
                           checkpoint_dir: str, poll: str = "1 second", available_now: bool = False,
                           arrivals: DataFrame | None = None) -> tuple[StreamingQuery, WeatherFileBatch]:
    """Start the job; it resumes from ``checkpoint_dir``, where it also keeps its log of files in ``files``."""
    run = start_run(spark, os.path.join(checkpoint_dir, "runs"))
    log = FileLog(spark, landing_dir, os.path.join(checkpoint_dir, "files"), run, arrivals)
    step = WeatherFileBatch(spark, log, output_dir, quarantine_dir, os.path.join(checkpoint_dir, "panes"))
    return _watch(spark, landing_dir, step, checkpoint_dir, poll, available_now), step


def _last_batch(query: StreamingQuery) -> int | None:
    """The number of the last micro-batch that has ended."""
    progress = query.lastProgress
    return progress["batchId"] if progress else None


def _is_processing(query: StreamingQuery) -> bool:
    status = query.status
    return status["isTriggerActive"] and status["isDataAvailable"]


def run_for(query: StreamingQuery, wait_seconds: float) -> None:
    """Let a stream run for so long, then stop it behind the micro-batch it is at.

    A micro-batch cut short would be repeated by the next run; waiting for its end saves that work. A look
    at the folder is not waited for: with many files it takes longer than the time to the next one, so the
    stream never rests."""
    query.awaitTermination(wait_seconds)
    last = _last_batch(query)
    while query.isActive and _is_processing(query) and _last_batch(query) == last:
        time.sleep(0.02)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_weather_file_job(spark: SparkSession, landing_dir: str, output_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, wait_seconds: float = 30.0, arrivals: DataFrame | None = None) -> WeatherFileBatch:
    """Watch ``landing_dir`` every second for ``wait_seconds``, then stop. The next run goes on from there."""
    query, step = start_weather_file_job(spark, landing_dir, output_dir, quarantine_dir, checkpoint_dir, arrivals=arrivals)
    run_for(query, wait_seconds)
    return step
