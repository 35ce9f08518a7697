"""Archived weather files: arrivals replace earlier ones in any order of loading. All lines are made up."""

import tempfile
from datetime import datetime, timedelta, timezone

from streamlens.operators import archive

START = datetime(2024, 4, 8, tzinfo=timezone.utc)
SCHEMA = "line_id long, file_path string, line_no int, line string, modified_at timestamp, arrived_at timestamp"


def lines(spark, rows):
    return spark.createDataFrame([(i, f"in/weather-input-{name}.txt", 1, line, START + timedelta(hours=made), START + timedelta(hours=came))
                                  for i, name, line, made, came in rows], SCHEMA)


def loaded(spark, root):
    return sorted((r.line_id, r.location, r.temperature, r.event_day.day) for r in archive.read_archive(spark, root).collect())


def test_arrivals_replace_earlier_ones_in_any_order(spark):
    first = lines(spark, [(1, "a", "Oslo,5", 1, 2), (2, "b", "Rome,20", 1, 2), (3, "c", "Bern,9", 30, 31)])
    # "a" comes again a day later, and "c" with nothing but a bad line, so its event day becomes empty.
    second = lines(spark, [(4, "a", "Oslo,6", 26, 50), (5, "c", "Bern", 49, 51)])
    want = [(2, "Rome", 20, 8), (4, "Oslo", 6, 9)]
    for order in ((first, second, first), (second, first), (first.union(second),)):
        root = tempfile.mkdtemp(prefix="archive-")
        for part in order:
            archive.load_archive(spark, root, part)
        assert loaded(spark, root) == want
        assert [tuple(r) for r in archive.read_archive_rejects(spark, root).collect()] == [
            ("in/weather-input-c.txt", 1, "Bern", "missing_field")]


def test_a_load_rewrites_only_the_days_it_changes(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    archive.load_archive(spark, root, lines(spark, [(1, "a", "Oslo,5", 1, 2), (2, "b", "Rome,20", 30, 2)]))
    new = lines(spark, [(3, "a", "Oslo,7", 1, 50)])
    assert [day.day for day in archive.load_arrivals(spark, root, new)] == [8]
    assert archive.load_arrivals(spark, root, new) == []
    assert loaded(spark, root) == [(2, "Rome", 20, 9), (3, "Oslo", 7, 8)]


def test_normals_truncate_toward_zero_and_may_be_missing(spark):
    past = spark.createDataFrame([("Oslo", -3, START), ("Oslo", -4, START + timedelta(days=1)), ("Oslo", 9, START + timedelta(hours=1))],
                                 "location string, temperature int, event_time timestamp")
    hourly = spark.createDataFrame([("Oslo", START + timedelta(days=9), 2, 5), ("Rome", START, 1, 1)],
                                   "location string, window_start timestamp, count long, average_temperature int")
    got = {(r.location, r.normal_count, r.normal_temperature, r.departure) for r in archive.compare_with_normals(hourly, past).collect()}
    assert got == {("Oslo", 2, -3, 8), ("Rome", 0, None, None)}
