"""Reading intake: a stream of deliveries becomes a table that holds each reading once.

Senders repeat readings, sometimes minutes later, and every repeat would count again in
all statistics. Spark's state store remembers each id ever seen with its earliest
delivery, so a micro-batch costs as much as the ids it brings, however many there are
already. A reading is new if all its deliveries so far lie in the current micro-batch, which
is told by the batch's own timestamp; only then is it appended.

The state never expires. Sessions that run this for long should keep it on disk
(``spark.sql.streaming.stateStore.providerClass``, see ``RECOMMENDED_CONF``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.streaming.sources import READINGS_SCHEMA, readings_stream
from streamlens.streaming.state import write_version


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Of each id that a micro-batch brings for the first time, the earliest delivery.

    Nulls stay null and no later delivery fills them. Rows without an id count as one reading.
    """
    values = [name for name in stream.columns if name not in ("reading_id", "arrival_time")]
    seen = (stream.withColumn("_batch", F.current_timestamp()).groupBy("reading_id")
            .agg(F.min(F.struct("arrival_time", *values)).alias("first"),
                 F.min("_batch").alias("_since"), F.max("_batch").alias("_until")))
    return seen.where("_since = _until").select("reading_id", *(f"first.{name}" for name in stream.columns if name != "reading_id"))


def start_reading_intake(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None,
                         processing_time: str = "1 second") -> StreamingQuery:
    """Append every new reading landing in ``source_dir`` to the table in ``table_dir``.

    A micro-batch writes a part of its own, which a retry replaces, so a stop at any
    moment loses and repeats nothing.
    """
    writer = (first_deliveries(readings_stream(spark, source_dir, max_files_per_trigger)).writeStream.outputMode("update")
              .foreachBatch(lambda new, batch_id: write_version(new, table_dir, batch_id))
              .option("checkpointLocation", os.path.join(checkpoint_dir, "source")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_taken_in(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading taken in so far, once."""
    return spark.read.schema(READINGS_SCHEMA + ", batch long").parquet(table_dir).drop("batch")
