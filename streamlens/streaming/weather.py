"""Streaming weather statistics jobs over readings landing as Parquet files.

``weather_statistics_stream`` appends every on-time and cumulative late pane;
``weather_upsert_stream`` keeps a keyed table of current results;
``weather_final_stream`` appends each window once, after its lateness expired.
All three share ``PaneProcessor`` and resume from their checkpoint folder.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.windows import window_start
from streamlens.operators.lateness import arrival_batch
from streamlens.operators.statistics import usable_rows
from streamlens.streaming.panes import PANE_SCHEMA, PaneProcessor, parquet_sink
from streamlens.streaming.results import RESULT_SCHEMA, read_results, results_sink
from streamlens.streaming.sources import readings_stream
from streamlens.streaming.state import start_run, versions

WINDOW = timedelta(seconds=10)
LATENESS = timedelta(seconds=20)


def _arrivals(stream: DataFrame, size: timedelta) -> DataFrame:
    rows = usable_rows(stream)
    return rows.select("location", "temperature", "event_time",
                       arrival_batch(F.col("arrival_time")).alias("batch"),
                       window_start(F.col("event_time"), size).alias("window_start"))


def start_weather_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                         mode: str = "panes", size: timedelta = WINDOW, lateness: timedelta = LATENESS,
                         available_now: bool = False, max_files_per_trigger: int | None = None,
                         processing_time: str = "1 second") -> tuple[StreamingQuery, PaneProcessor]:
    """Start the statistics stream; returns the query and its processor."""
    run = start_run(spark, os.path.join(checkpoint_dir, "runs"))
    processor = PaneProcessor(spark, os.path.join(checkpoint_dir, "panes"),
                              results_sink(spark, sink_dir) if mode == "upsert" else parquet_sink(sink_dir, run),
                              mode, size, lateness)
    stream = _arrivals(readings_stream(spark, source_dir, max_files_per_trigger), size)
    writer = (stream.writeStream.foreachBatch(processor)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "source")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(), processor


def run_until_input_ends(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                         mode: str = "panes", **kwargs) -> DataFrame:
    """Process everything in ``source_dir``, then treat the input as ended
    (infinite watermark). Returns the sink contents."""
    query, processor = start_weather_stream(spark, source_dir, sink_dir, checkpoint_dir, mode,
                                            available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    processor.finish()
    return read_sink(spark, sink_dir, mode)


def read_sink(spark: SparkSession, sink_dir: str, mode: str = "panes", with_run: bool = False) -> DataFrame:
    """The sink table: all appended rows, or for ``upsert`` the current row of each key.

    ``with_run`` adds to appended rows the number of the run that wrote them, from 1."""
    if mode == "upsert":
        return read_results(spark, sink_dir)
    schema = (PANE_SCHEMA if mode == "panes" else RESULT_SCHEMA) + (", run int" if with_run else "")
    if not versions(spark, sink_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch long").parquet(sink_dir).drop("batch")
