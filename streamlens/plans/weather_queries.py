"""Queries over typed readings (``readings``) and landed weather lines (``weather_lines``)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.windows import window_start
from streamlens.operators import archive, faults, lateness, measurements, panes, statistics
from streamlens.operators.files import copied_files, first_arrivals, lines_of
from streamlens.operators.udfs import CountAndTruncatedMean, combine_per_key
from streamlens.session import scratch_dir, written_table
from streamlens.sources.tables import read_table

WINDOW = timedelta(seconds=10)
LATENESS = timedelta(seconds=20)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


# ---- statistics -----------------------------------------------------------

def keyed_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.keyed_statistics(_readings(spark, data_dir))


def windowed_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.windowed_statistics(_readings(spark, data_dir), WINDOW)


def hourly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.windowed_statistics(_readings(spark, data_dir), timedelta(hours=1))


def statistics_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = statistics.windowed_statistics(_readings(spark, data_dir), WINDOW)
    return statistics.statistics_lines(stats).select("location", "window_start", "window_end", "line")


def readings_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.count_per_key(_readings(spark, data_dir))


def combine_per_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-combiner surface with its default: count and truncated mean."""
    return combine_per_key(_readings(spark, data_dir), CountAndTruncatedMean())


def reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.tag_windows(_readings(spark, data_dir), WINDOW)


def format_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurements.format_measurements(_readings(spark, data_dir))


# ---- lateness and panes ---------------------------------------------------

def _labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = statistics.usable_rows(_readings(spark, data_dir))
    rows = rows.withColumn("batch", lateness.arrival_batch(F.col("arrival_time"))) \
               .withColumn("window_start", window_start(F.col("event_time"), WINDOW))
    return lateness.label_rows(rows, WINDOW, LATENESS)


def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable reading labelled on time, late or dropped at its arrival."""
    return _labelled_readings(spark, data_dir).select(
        "reading_id", "location", "event_time", "arrival_time", "window_start", "watermark", "status")


def dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output for audit: the readings a windowed stream discards."""
    return (_labelled_readings(spark, data_dir).where(F.col("status") == lateness.DROPPED)
            .select("reading_id", "location", "temperature", "event_time", "arrival_time", "watermark"))


def _status_counts(labelled: DataFrame, key: Column) -> DataFrame:
    def n(status: str) -> Column:
        return F.count_if(F.col("status") == status).alias(status)
    return labelled.groupBy(key).agg(n(lateness.ON_TIME), n(lateness.LATE), n(lateness.DROPPED))


def lateness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: readings on time, late but accepted, and too late."""
    return _status_counts(_labelled_readings(spark, data_dir), F.col("location"))


def lateness_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: readings on time, late but accepted, and too late."""
    minute = F.timestamp_seconds(F.col("batch") - F.pmod(F.col("batch"), F.lit(60)))
    return _status_counts(_labelled_readings(spark, data_dir), minute.alias("minute_start"))


def lateness_options(spark: SparkSession, data_dir: str, options: Sequence[int] = (0, 10, 20, 30, 60, 300, 3600)) -> DataFrame:
    """Per allowed lateness: readings lost, results left incomplete and revisions written."""
    return lateness.compare_lateness(_labelled_readings(spark, data_dir), options, WINDOW)


def sensor_fault_job(spark: SparkSession, data_dir: str, lowest: int = faults.LOWEST, highest: int = faults.HIGHEST) -> DataFrame:
    """Write the statistics without faulty readings, set those aside, and list the results they had distorted."""
    folder = scratch_dir(spark, "sensor-faults")
    return faults.without_faults(_readings(spark, data_dir), f"{folder}/statistics", f"{folder}/quarantine", lowest, highest, WINDOW)


def pane_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every on-time and cumulative late pane, replaying readings in arrival order."""
    return panes.pane_history(_readings(spark, data_dir), WINDOW, LATENESS)


def pane_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.pane_revisions(panes.pane_history(_readings(spark, data_dir), WINDOW, LATENESS))


# ---- weather lines --------------------------------------------------------

def parse_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines as measurements; bad ones are written to a quarantine table beside them."""
    good, _ = measurements.parse_with_quarantine(_weather_lines(spark, data_dir), scratch_dir(spark, "parsed-lines"),
                                                 ("line_id", "file_path", "line_no"))
    return good.select("line_id", "location", "temperature")


def weather_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurements.line_rejects(_weather_lines(spark, data_dir))


def weather_rejects_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurements.rejects_per_file(_weather_lines(spark, data_dir))


def quarantine_reasons_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines per reason and day of arrival, of the landing folder and its archive."""
    columns = ("line", "arrived_at")
    lines = _weather_lines(spark, data_dir).select(*columns).union(
        read_table(spark, data_dir, "weather_archive").select(*columns))
    return measurements.reject_reasons_per_day(lines)


def parse_weather_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line and fail the job on the first bad one."""
    return measurements.parse_measurements_strict(_weather_lines(spark, data_dir))


def watched_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files a folder watch reads, once each, at their first arrival."""
    return first_arrivals(_weather_lines(spark, data_dir))


def copied_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched files that repeat the lines of an earlier one under another name, and so count twice."""
    lines = _weather_lines(spark, data_dir)
    return copied_files(lines_of(lines, first_arrivals(lines)))


def _watched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of the files a folder watch reads, with event time and arrival.

    They are written out, so that neither the watermarks nor the labels parse them again."""
    lines = _weather_lines(spark, data_dir)
    read = lines_of(lines, first_arrivals(lines))
    good = measurements.split_parsed(measurements.with_parsed(read), True,
                                     ("line_id", "file_path", "location", "temperature", "modified_at", "arrived_at"))
    return written_table(good.select("line_id", "file_path", "location", "temperature",
                                     F.col("modified_at").alias("event_time"), F.col("arrived_at").alias("arrival_time")), "watched-lines")


def file_line_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _watched_lines(spark, data_dir)
    rows = rows.withColumn("batch", lateness.arrival_batch(F.col("arrival_time"))) \
               .withColumn("window_start", window_start(F.col("event_time"), WINDOW))
    labelled = lateness.label_rows(rows, WINDOW, LATENESS)
    return labelled.select("line_id", "file_path", "event_time", "watermark", "status")


def file_pane_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.pane_history(_watched_lines(spark, data_dir), WINDOW, LATENESS)


def windowed_pane_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every pane's line into the shard files of its window and pane
    index (at most two per pair) and list what was written."""
    from streamlens.streaming.weather_files import read_pane_files, write_pane_files

    folder = scratch_dir(spark, "pane-files")
    write_pane_files(panes.pane_history(_readings(spark, data_dir), WINDOW, LATENESS), folder)
    written = read_pane_files(spark, folder)
    location = F.regexp_extract(F.col("line"), r"\A(.*),[^,]*,[^,]*\z", 1)
    return written.select(location.alias("location"), "window_start", "window_end", "pane_index", "timing",
                          "shard", "line")


def weather_archive_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived weather files day by day into one table of measurements."""
    folder = scratch_dir(spark, "weather-archive")
    archive.load_archive(spark, folder, read_table(spark, data_dir, "weather_archive"))
    return archive.read_archive(spark, folder)


def weather_normals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's hourly mean beside its normal, the archive's mean at the same hour of day."""
    return archive.compare_with_normals(hourly_statistics(spark, data_dir), weather_archive_load_job(spark, data_dir))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location spellings that differ only in case, blanks or Unicode form."""
    from streamlens.operators.variants import spelling_variants

    return spelling_variants(_readings(spark, data_dir), "location")
