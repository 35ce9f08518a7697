"""A table of measurements kept from archived weather files, and hourly normals drawn from it.

Files are loaded one arrival day at a time. A file that arrives again replaces all lines its path
brought earlier, whatever day they belong to. The table is divided by event day; a load rewrites
the days it changes and no others. Below the table's folder lie:

* ``measurements/batch=<n>/event_day=<d>``: of each day, the newest folder is its content
* ``lines/batch=<n>``: the bad lines that load ``n`` set aside
* ``arrivals/batch=<n>``: which arrivals load ``n`` took in. It is written last: a load that
  failed before has no effect, and the next one writes over what it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.windows import truncating_mean
from streamlens.operators.measurements import is_weather_file, with_parsed
from streamlens.session import written_table
from streamlens.streaming import state as versions

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
MEASUREMENTS = "line_id long, file_path string, location string, temperature int, event_time timestamp, event_day date"
ARRIVALS = "file_path string, arrived_at timestamp, days array<date>"
LINES = ("line_id long, file_path string, line_no int, line string, arrived_at timestamp, location string, temperature int, "
         "reason string, event_time timestamp, event_day date, bad boolean")


def _day_number(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / DAY_MICROS).cast("int")


def _loads(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """What all finished loads wrote to ``table``, with the load's number as ``batch``."""
    done = versions.versions(spark, f"{root}/arrivals")
    if not done or not versions.versions(spark, f"{root}/{table}"):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(f"{root}/{table}").where(F.col("batch") <= done[-1])


def _current_days(spark: SparkSession, root: str) -> DataFrame:
    table = _loads(spark, root, "measurements", MEASUREMENTS)
    newest = table.groupBy("event_day").agg(F.max("batch").alias("batch"))
    # An emptied day holds one row without a line.
    return table.join(newest, ["event_day", "batch"], "left_semi").where("line_id is not null").drop("batch")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, file_path, location, temperature, event_time, event_day``: the table as it is now."""
    return _current_days(spark, root).select("line_id", "file_path", "location", "temperature", "event_time", "event_day")


def read_archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``file_path, line_no, line, reason``: every bad line that a load set aside."""
    return _loads(spark, root, "lines", LINES).where("bad").select("file_path", "line_no", "line", "reason")


def load_arrivals(spark: SparkSession, root: str, lines: DataFrame) -> list:
    """Take in the arrivals in ``lines`` that are newer than what the table has of their paths;
    return the event days that were rewritten."""
    number = max(versions.versions(spark, f"{root}/arrivals"), default=-1) + 1
    known = _loads(spark, root, "arrivals", ARRIVALS).groupBy("file_path").agg(
        F.max("arrived_at").alias("known"), F.max_by("days", "arrived_at").alias("days"))
    newer = (lines.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at")).join(known, "file_path", "left")
             .where("known is null or arrived_at > known").select("file_path", "arrived_at"))
    taken = written_table(lines.join(newer, ["file_path", "arrived_at"], "left_semi").select(
        "line_id", "file_path", "line_no", "line", "arrived_at", F.col("modified_at").alias("event_time"),
        F.date_from_unix_date(_day_number(F.col("modified_at"))).alias("event_day")), "archive-arrivals")
    parsed = with_parsed(taken).select("line_id", "file_path", "line_no", "line", "arrived_at", "location", "temperature",
                                       "reason", "event_time", "event_day").withColumn("bad", F.col("reason").isNotNull())
    folder = versions.version_path(f"{root}/lines", number)
    parsed.write.mode("overwrite").partitionBy("bad").parquet(folder)
    parsed = spark.read.schema(LINES).parquet(folder)

    arrivals = parsed.groupBy("file_path", "arrived_at").agg(F.collect_set(F.when(~F.col("bad"), F.col("event_day"))).alias("days"))
    replaced = known.join(arrivals.select("file_path"), "file_path", "left_semi")
    # One row per calendar day that the arrivals touch.
    days = sorted(row[0] for row in arrivals.select(F.explode("days")).union(replaced.select(F.explode("days"))).distinct().collect())
    if days:
        columns = ["line_id", "file_path", "location", "temperature", "event_time", "event_day"]
        kept = (_current_days(spark, root).where(F.col("event_day").isin(days))
                .join(arrivals.select("file_path"), "file_path", "left_anti").select(columns))
        emptied = spark.range(1).select(F.explode(F.array(*map(F.lit, days))).alias("event_day"))
        (kept.union(parsed.where("not bad").select(columns)).unionByName(emptied, allowMissingColumns=True)
         .repartition("event_day", "file_path").write.mode("overwrite").partitionBy("event_day")
         .parquet(versions.version_path(f"{root}/measurements", number)))
    if days or not parsed.isEmpty():
        versions.write_version(arrivals, f"{root}/arrivals", number)
        versions.remove_folder(spark, f"{folder}/bad=false")
    return days


def load_archive(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Load the weather files among ``lines`` (``line_id, file_path, line_no, line, modified_at, arrived_at``)
    day by day of arrival. Any order of days gives the same table, and loading a day again changes nothing."""
    files = lines.where(is_weather_file("file_path"))
    for day in sorted(row[0] for row in files.select(_day_number(F.col("arrived_at"))).distinct().collect()):
        start, end = (F.timestamp_micros(F.lit(d * DAY_MICROS)) for d in (day, day + 1))
        load_arrivals(spark, root, files.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end)))


def _hour_of_day(time: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(time) / HOUR_MICROS), F.lit(24))


def compare_with_normals(hourly: DataFrame, past: DataFrame) -> DataFrame:
    """Add to hourly statistics the mean of ``past`` measurements at the same place and UTC hour of day, and the departure from it.

    Without such measurements ``normal_count`` is 0 and the other two are null."""
    normals = past.groupBy("location", _hour_of_day(F.col("event_time")).alias("hour")).agg(
        F.count("*").alias("normal_count"), F.sum(F.col("temperature").cast("long")).alias("total"))
    normals = normals.select("location", "hour", "normal_count",
                             truncating_mean(F.col("total"), F.col("normal_count")).alias("normal_temperature"))
    return hourly.withColumn("hour", _hour_of_day(F.col("window_start"))).join(normals, ["location", "hour"], "left").select(
        "location", "window_start", "count", "average_temperature", F.coalesce("normal_count", F.lit(0).cast("long")).alias("normal_count"),
        "normal_temperature", (F.col("average_temperature").cast("long") - F.col("normal_temperature")).alias("departure"))
