"""The reading intake keeps each reading once, however its input is cut, stopped or repeated. All readings are made up."""

import os
import tempfile

import pytest

from streamlens.streaming import intake
from tests.test_streaming import at, land

# Deliveries in order of arrival: id, location, temperature, event second, arrival second.
DELIVERIES = [
    (1, "Oslo", 4, 0, 1), (2, "Rome", 20, 0, 1), (1, "Oslo", 4, 0, 1), (3, None, 7, 1, 2), (2, "Rome", 21, 0, 3),
    (4, "Oslo ", None, None, 4), (3, "Paris", 7, 1, 5), (5, "oslo", 4, 0, 5), (4, "Oslo", 9, 4, 600), (1, "Oslo", 5, 0, 90_000),
]
# By hand: the earliest delivery of each id, nulls kept.
TAKEN_IN = {(1, "Oslo", 4, 0, 1), (2, "Rome", 20, 0, 1), (3, None, 7, 1, 2), (4, "Oslo ", None, None, 4), (5, "oslo", 4, 0, 5)}
SCHEMA = "reading_id long, location string, temperature int, event_time timestamp, arrival_time timestamp"


def frame(spark, rows):
    return spark.createDataFrame([(i, place, t, None if event is None else at(event), at(arrival))
                                  for i, place, t, event, arrival in rows], SCHEMA)


def collected(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cuts", [[10], [1, 2, 3, 7, 10], [4, 10]])
def test_each_reading_once_for_any_cut_and_restart(spark, cuts):
    work = tempfile.mkdtemp(prefix="intake-")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    for i, (a, b) in enumerate(zip([0, *cuts], cuts)):
        land(spark, frame(spark, DELIVERIES[a:b]), landing, f"r{i}.parquet", 1_700_000_000 + i)
        if i % 2 or b == len(DELIVERIES):
            # Each start resumes from the checkpoint and takes one file at a time.
            intake.start_reading_intake(spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    got = collected(intake.read_taken_in(spark, table))
    assert got == collected(frame(spark, TAKEN_IN))

    again = tempfile.mkdtemp(prefix="intake-")
    land(spark, intake.read_taken_in(spark, table), f"{again}/landing", "all.parquet", 1_700_000_000)
    intake.start_reading_intake(spark, f"{again}/landing", f"{again}/table", f"{again}/ckpt", available_now=True).awaitTermination()
    assert collected(intake.read_taken_in(spark, f"{again}/table")) == got


def test_a_repeated_micro_batch_replaces_its_part(spark):
    """The last commit is lost, as when the driver dies just before it."""
    work = tempfile.mkdtemp(prefix="intake-")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    land(spark, frame(spark, DELIVERIES[:5]), landing, "r0.parquet", 1_700_000_000)
    land(spark, frame(spark, DELIVERIES[5:]), landing, "r1.parquet", 1_700_000_001)
    intake.start_reading_intake(spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    commits = f"{ckpt}/source/commits"
    for name in ("1", ".1.crc"):
        os.unlink(f"{commits}/{name}")
    intake.start_reading_intake(spark, landing, table, ckpt, available_now=True).awaitTermination()
    assert collected(intake.read_taken_in(spark, table)) == collected(frame(spark, TAKEN_IN))
