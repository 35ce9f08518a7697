"""Parsing, statistics, lateness and panes on hand-made inputs."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.operators import panes, statistics

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
SENTINEL = "~watermark"


def at(seconds: float) -> datetime:
    return BASE + timedelta(seconds=seconds)


def utc(dt):
    """Collected timestamps are naive in the session zone (UTC)."""
    return dt if dt is None or dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def readings(spark, rows):
    """rows: (location, temperature, event seconds, arrival seconds)."""
    data = [(i, loc, t, at(ev) if ev is not None else None, at(arr)) for i, (loc, t, ev, arr) in enumerate(rows)]
    return spark.createDataFrame(data, "reading_id long, location string, temperature int, "
                                       "event_time timestamp, arrival_time timestamp")


def stats(df):
    return sorted((r.location, r["count"], r.average_temperature) for r in df.collect())


def test_keyed_statistics_fixtures(spark):
    assert stats(statistics.keyed_statistics(readings(spark, []))) == []
    assert stats(statistics.keyed_statistics(readings(spark, [("Berlin", 25, 0, 0)]))) == [("Berlin", 1, 25)]
    three = readings(spark, [("London", 15, 0, 0), ("Berlin", 25, 0, 0), ("London", 17, 0, 0)])
    assert stats(statistics.keyed_statistics(three)) == [("Berlin", 1, 25), ("London", 2, 16)]
    neg = readings(spark, [("Oslo", -3, 0, 0), ("Oslo", -4, 0, 0), ("Oslo", None, 0, 0), (None, 5, 0, 0)])
    assert stats(statistics.keyed_statistics(neg)) == [("Oslo", 2, -3)]


def test_sums_do_not_wrap(spark):
    big = readings(spark, [("X", 2**31 - 1, 0, 0)] * 3 + [("Y", -2**31, 0, 0)] * 2)
    assert stats(statistics.keyed_statistics(big)) == [("X", 3, 2**31 - 1), ("Y", 2, -2**31)]


def test_window_boundaries(spark):
    df = readings(spark, [("L", 1, 9.999, 20), ("L", 3, 10.0, 20), ("L", 5, 60, 70), ("L", 7, 70, 80)])
    got = sorted((utc(r.window_start), r["count"]) for r in statistics.windowed_statistics(df).collect())
    assert got == [(at(0), 1), (at(10), 1), (at(60), 1), (at(70), 1)]


def pane_rows(df):
    return sorted((utc(r.window_start), r.location, r.pane_index, r.timing, r["count"], r.average_temperature)
                  for r in df.collect() if r.location != SENTINEL)


def test_two_windows(spark):
    df = readings(spark, [("London", 15, 0, 1), ("Berlin", 25, 0, 1), (SENTINEL, 0, 11, 2), ("London", 17, 11, 3)])
    assert pane_rows(panes.pane_history(df)) == [
        (at(0), "Berlin", 0, "on_time", 1, 25), (at(0), "London", 0, "on_time", 1, 15),
        (at(10), "London", 0, "on_time", 1, 17)]


def test_late_row_accepted(spark):
    df = readings(spark, [("London", 15, 1, 1), ("Berlin", 25, 2, 1), (SENTINEL, 0, 11, 2), ("London", 17, 3, 3)])
    assert pane_rows(panes.pane_history(df)) == [
        (at(0), "Berlin", 0, "on_time", 1, 25), (at(0), "London", 0, "on_time", 1, 15),
        (at(0), "London", 1, "late", 2, 16)]


def test_late_row_dropped(spark):
    df = readings(spark, [("London", 15, 1, 1), ("Berlin", 25, 2, 1), (SENTINEL, 0, 31, 2), ("London", 17, 3, 3)])
    assert pane_rows(panes.pane_history(df)) == [
        (at(0), "Berlin", 0, "on_time", 1, 25), (at(0), "London", 0, "on_time", 1, 15)]


@pytest.mark.parametrize("watermark, timing", [(29, "late"), (30, None), (29.999, "late")])
def test_lateness_boundary(spark, watermark, timing):
    df = readings(spark, [("A", 1, 1, 1), (SENTINEL, 0, watermark, 2), ("A", 3, 3, 3)])
    got = [(p[2], p[3]) for p in pane_rows(panes.pane_history(df))]
    assert got == [(0, "on_time")] + ([(1, timing)] if timing else [])


def test_only_late_rows_start_at_pane_zero(spark):
    df = readings(spark, [(SENTINEL, 0, 15, 1), ("A", 4, 5, 2), ("A", 6, 6, 3)])
    assert pane_rows(panes.pane_history(df)) == [(at(0), "A", 0, "late", 1, 4), (at(0), "A", 1, "late", 2, 5)]


def test_same_second_rows_share_a_watermark(spark):
    # Rows of one arrival second are one batch: the second row does not see the first.
    df = readings(spark, [("A", 1, 50, 60.1), ("A", 2, 1, 60.9)])
    assert pane_rows(panes.pane_history(df)) == [(at(0), "A", 0, "on_time", 1, 2), (at(50), "A", 0, "on_time", 1, 1)]


def test_revisions_and_finals(spark):
    df = readings(spark, [("A", 10, 1, 1), (SENTINEL, 0, 12, 2), ("A", 20, 2, 3), ("A", 31, 3, 4)])
    p = panes.pane_history(df)
    rev = [r for r in panes.pane_revisions(p).collect() if r.location == "A"]
    assert [(r.on_time_count, r.on_time_average, r.final_count, r.final_average, r.late_panes) for r in rev] == \
        [(1, 10, 3, 20, 2)]
    fin = [r for r in panes.final_results(p).collect() if r.location == "A"]
    assert [(r["count"], r.average_temperature) for r in fin] == [(3, 20)]


def test_running_max_spans_blocks(spark):
    from streamlens.operators.lateness import exclusive_running_max
    rows = [(s, v) for s, v in [(0, 5), (3599, 1), (3600, 2), (86399, 9), (86400, 3), (90000, 4), (200000, 1)]]
    df = spark.createDataFrame(rows, "b long, v long")
    got = sorted(tuple(r) for r in exclusive_running_max(df, "b", "v", "prior").collect())
    assert got == [(0, None), (3599, 5), (3600, 5), (86399, 5), (86400, 9), (90000, 9), (200000, 9)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "Ç"]), st.integers(-50, 50),
                          st.integers(0, 90), st.integers(0, 40)), min_size=1, max_size=30))
def test_final_pane_equals_statistics_of_kept_rows(spark, raw):
    from streamlens.functions.windows import window_start
    from pyspark.sql import functions as F
    from streamlens.operators.lateness import DROPPED, arrival_batch, label_rows

    # Arrival second = event second + a delay, so rows arrive out of order.
    rows = [(loc, t, ev, ev + delay) for loc, t, ev, delay in raw]
    df = readings(spark, rows)
    finals = panes.final_results(panes.pane_history(df))
    prepared = (df.withColumn("batch", arrival_batch(F.col("arrival_time")))
                .withColumn("window_start", window_start(F.col("event_time"), 10)))
    kept = label_rows(prepared, panes.WINDOW).where(F.col("status") != DROPPED)
    want = statistics.windowed_statistics(kept)
    cols = ["location", "window_start", "count", "average_temperature"]
    assert sorted(tuple(r[c] for c in cols) for r in finals.collect()) == \
        sorted(tuple(r[c] for c in cols) for r in want.collect())


def test_what_faulty_sensors_distort(spark, tmp_path):
    """By hand: windows of ten seconds, 999 and -999 are faults, -30 and 50 are not."""
    from streamlens.operators.faults import plausible_statistics, without_faults

    rows = [("Oslo", 4, 1), ("Oslo", 999, 2), ("Oslo", -7, 3), ("Rome", 50, 1), ("Rome", -30, 1), ("Bern", -999, 12), (None, 999, 1)]
    df = spark.createDataFrame(rows, "location string, temperature int, s long").selectExpr("*", "timestamp_seconds(s) AS event_time")
    found = without_faults(df, f"{tmp_path}/statistics", f"{tmp_path}/quarantine")
    assert {(r.location, r.faults, r["count"], r.average_temperature, r.plausible_average) for r in found.collect()} == {
        ("Oslo", 1, 3, 332, -1), ("Bern", 1, 1, -999, None)}
    plain = plausible_statistics(spark.read.parquet(f"{tmp_path}/statistics")).collect()
    assert {(r.location, r["count"], r.average_temperature) for r in plain} == {("Oslo", 2, -1), ("Rome", 2, 10)}
    assert {(r.location, r.s) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {("Oslo", 2), ("Bern", 12)}


def test_copied_files(spark):
    """By hand: b repeats a; c has the same lines in other places; d and e are equal and arrive together."""
    from streamlens.operators.files import copied_files

    files = {"b": (["x", "y"], 5), "a": (["x", "y"], 1), "c": (["y", "x"], 0), "e": (["z", "z"], 3), "d": (["z", "z"], 3), "f": (["z"], 1)}
    rows = [(path, i, line, at) for path, (lines, at) in files.items() for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string, arrived_at int")
    assert {tuple(r) for r in copied_files(df).collect()} == {("b", "a", 5, 2), ("e", "d", 3, 2)}


def test_lateness_options_without_late_rows(spark):
    from datetime import timedelta

    from streamlens.operators.lateness import compare_lateness

    none = spark.createDataFrame([], "location string, window_start timestamp, batch long, watermark timestamp")
    assert [tuple(r) for r in compare_lateness(none, [20, 0, 20], timedelta(seconds=10)).collect()] == [(0, 0, 0, 0, 0), (20, 0, 0, 0, 0)]
