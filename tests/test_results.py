"""The keyed results table: only touched hours are rewritten, and a correction repairs what a stream has missed. All readings are made up."""

import os
import tempfile

from streamlens.operators.statistics import windowed_statistics
from streamlens.streaming import weather
from streamlens.streaming.results import RESULT_SCHEMA, correct_results, merge_results, read_results
from tests.test_streaming import ROWS, at, land, readings_df


def results(spark, rows):
    return spark.createDataFrame([(place, at(start), at(start + 10), n, mean) for place, start, n, mean in rows], RESULT_SCHEMA)


def table(spark, root):
    return sorted((r.location, int((r.window_start.replace(tzinfo=None) - at(0).replace(tzinfo=None)).total_seconds()),
                   r["count"], r.average_temperature) for r in read_results(spark, root).collect())


def test_a_write_replaces_keys_and_leaves_other_hours_alone(spark):
    root = tempfile.mkdtemp(prefix="results-")
    assert table(spark, root) == []
    merge_results(spark, root, results(spark, [("Oslo", 0, 1, 5), ("Rome", 0, 2, 20), ("Oslo", 7200, 1, 6)]), 0)
    assert len(merge_results(spark, root, results(spark, [("Oslo", 0, 3, 4), ("Bern", 10, 1, 9)]), 1)) == 1
    want = [("Bern", 10, 1, 9), ("Oslo", 0, 3, 4), ("Oslo", 7200, 1, 6), ("Rome", 0, 2, 20)]
    assert table(spark, root) == want
    assert len([name for name in os.listdir(f"{root}/batch=1") if name.startswith("hour=")]) == 1
    # The same write again, as after a crash, changes nothing.
    merge_results(spark, root, results(spark, [("Oslo", 0, 3, 4), ("Bern", 10, 1, 9)]), 1)
    assert table(spark, root) == want


def test_correction_adds_what_arrived_too_late(spark):
    work = tempfile.mkdtemp(prefix="correct-")
    readings = readings_df(spark, ROWS)
    for i, (a, b) in enumerate([(0, 9), (9, 15), (15, len(ROWS))]):
        land(spark, readings_df(spark, ROWS[a:b], a), f"{work}/landing", f"r{i}.parquet", 1_700_000_000 + i)
    weather.run_until_input_ends(spark, f"{work}/landing", f"{work}/sink", f"{work}/ckpt", "upsert", max_files_per_trigger=1)
    repaired = correct_results(spark, f"{work}/sink", readings)
    # By hand: after second 41 has been seen, readings of the first window (ends at 10) are dropped.
    got = {(r.location, r.streamed_count, r.streamed_average, r["count"], r.average_temperature) for r in repaired.collect()}
    assert got == {("Berlin", 1, 25, 2, 16), ("London", 4, 16, 5, 13)}
    full = {tuple(r) for r in windowed_statistics(readings).collect()}
    assert {tuple(r) for r in read_results(spark, f"{work}/sink").select(*windowed_statistics(readings).columns).collect()} == full
    files = sorted(os.listdir(f"{work}/sink"))
    assert correct_results(spark, f"{work}/sink", readings).count() == 0
    assert sorted(os.listdir(f"{work}/sink")) == files
