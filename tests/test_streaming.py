"""Streams equal their batch counterparts, also when stopped and resumed."""

import os
import shutil
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from streamlens.operators import letters, panes
from streamlens.operators.greetings import review_greetings
from streamlens.streaming import text as text_streams
from streamlens.streaming import weather

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(s):
    return BASE + timedelta(seconds=s)


# Made-up readings: (location, temperature, event second, arrival second), in
# arrival order, with on-time, late, dropped, negative, repeated and null rows.
ROWS = [
    ("London", 15, 1, 1), ("Berlin", 25, 2, 1), ("London", 16, 4, 2), ("Oslo", -3, 5, 2),
    ("Oslo", -4, 6, 3), ("Berlin", 19, 12, 12), ("London", 17, 3, 13), ("London", 17, 3, 13),
    ("Oslo", None, 7, 13), (None, 5, 7, 13), ("Berlin", 1, 14, 14), ("Oslo", 2, 8, 20),
    ("London", 30, 41, 41), ("Berlin", 7, 9, 42), ("Oslo", 4, 35, 43), ("London", 9, 38, 44),
    ("Ærø", 11, 44, 60), ("Ærø", 12, 45, 60), ("Berlin", 8, 31, 61), ("London", 1, 2, 62),
]


def readings_df(spark, rows, first_id=0):
    data = [(first_id + i, loc, t, at(ev) if ev is not None else None, at(arr))
            for i, (loc, t, ev, arr) in enumerate(rows)]
    return spark.createDataFrame(data, "reading_id long, location string, temperature int, "
                                       "event_time timestamp, arrival_time timestamp")


def land(spark, df, folder, name, mtime):
    """Write one Parquet file into the landing folder with a given modification time."""
    tmp = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    shutil.move(os.path.join(tmp, part), target)
    os.utime(target, (mtime, mtime))


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


PANE_COLS = ["location", "window_start", "pane_index", "timing", "count", "average_temperature"]
RESULT_COLS = ["location", "window_start", "count", "average_temperature"]


@pytest.mark.parametrize("mode", ["panes", "upsert", "final"])
def test_stream_equals_batch_replay_with_restart(spark, mode):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    chunks = [ROWS[:5], ROWS[5:11], ROWS[11:16], ROWS[16:]]
    offset = 0
    for i, chunk in enumerate(chunks[:2]):
        land(spark, readings_df(spark, chunk, offset), landing, f"r{i}.parquet", 1_700_000_000 + i)
        offset += len(chunk)
    q, _ = weather.start_weather_stream(spark, landing, sink, ckpt, mode, available_now=True)
    q.awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        land(spark, readings_df(spark, chunk, offset), landing, f"r{i}.parquet", 1_700_000_000 + i)
        offset += len(chunk)
    got = weather.run_until_input_ends(spark, landing, sink, ckpt, mode)
    history = panes.pane_history(readings_df(spark, ROWS))
    if mode == "panes":
        assert rows_of(got, PANE_COLS) == rows_of(history, PANE_COLS)
    else:
        assert rows_of(got, RESULT_COLS) == rows_of(panes.final_results(history), RESULT_COLS)


@pytest.mark.parametrize("mode", ["panes", "final", "upsert"])
def test_arrival_second_spread_over_files(spark, mode):
    """Files cut within an arrival second, read one at a time; the first is a year older than the rest."""
    work = tempfile.mkdtemp(prefix="cuts-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    cuts = [0, 1, 3, 7, 12, 17, len(ROWS)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        land(spark, readings_df(spark, ROWS[a:b], a), landing, f"r{i}.parquet", 1_700_000_000 + i - (i == 0) * 31_536_000)
    got = weather.run_until_input_ends(spark, landing, sink, ckpt, mode, max_files_per_trigger=1)
    history = panes.pane_history(readings_df(spark, ROWS))
    cols = PANE_COLS if mode == "panes" else RESULT_COLS
    assert rows_of(got, cols) == rows_of(history if mode == "panes" else panes.final_results(history), cols)
    before = rows_of(got, cols)
    assert rows_of(weather.run_until_input_ends(spark, landing, sink, ckpt, mode), cols) == before


@pytest.mark.parametrize("stop", [6, 12, 18])
def test_each_pane_is_written_by_one_run(spark, stop):
    """The stop may cut an arrival second; the second is then counted whole in the second run."""
    work = tempfile.mkdtemp(prefix="runs-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    land(spark, readings_df(spark, ROWS[:stop]), landing, "r0.parquet", 1_700_000_000)
    query, _ = weather.start_weather_stream(spark, landing, sink, ckpt)
    query.processAllAvailable()
    query.stop()
    land(spark, readings_df(spark, ROWS[stop:], stop), landing, "r1.parquet", 1_700_000_001)
    weather.run_until_input_ends(spark, landing, sink, ckpt)
    rows = weather.read_sink(spark, sink, with_run=True).collect()
    assert Counter(tuple(r[c] for c in PANE_COLS) for r in rows) == rows_of(panes.pane_history(readings_df(spark, ROWS)), PANE_COLS)
    seen = max(event for place, t, event, _ in ROWS[:stop] if event is not None)
    assert all(r.run == 2 for r in rows if r.window_end.replace(tzinfo=timezone.utc) > at(seen))
    assert {r.run for r in rows} == ({2} if stop == 6 else {1, 2})


def test_empty_folder_gives_no_rows(spark):
    work = tempfile.mkdtemp(prefix="empty-")
    os.makedirs(f"{work}/landing")
    assert weather.run_until_input_ends(spark, f"{work}/landing", f"{work}/sink", f"{work}/ckpt").count() == 0


def write_text(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


FILES = {
    "a.txt": ["Hello world", "HELLO İstanbul", " hello", "nothing"],
    "b.txt": ["hello", "hello", "Helloween", ""],
    "c.txt": ["Grüße ß", "ᾀᾳ ǅ", "hello again"],
}


def test_greeting_stream_equals_batch_with_restart(spark):
    work = tempfile.mkdtemp(prefix="greet-")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/out", f"{work}/ckpt"
    names = sorted(FILES)
    write_text(inbox, names[0], FILES[names[0]], 1_700_000_000)
    text_streams.start_greeting_review_stream(spark, inbox, out, ckpt, available_now=True).awaitTermination()
    for i, n in enumerate(names[1:], start=1):
        write_text(inbox, n, FILES[n], 1_700_000_000 + i)
    text_streams.start_greeting_review_stream(spark, inbox, out, ckpt, available_now=True).awaitTermination()
    got = rows_of(text_streams.read_greeting_output(spark, out), ["file_path", "line"])
    batch = spark.createDataFrame([(n, i, l) for n in names for i, l in enumerate(FILES[n])],
                                  "file_path string, line_id long, line string")
    want = rows_of(review_greetings(batch, keep=("file_path",)), ["file_path", "line"])
    assert got == want and sum(got.values()) == 6


def test_letter_stream_equals_batch_with_restart(spark):
    work = tempfile.mkdtemp(prefix="letters-")
    shelf, out, ckpt = f"{work}/shelf", f"{work}/out", f"{work}/ckpt"
    names = sorted(FILES)
    write_text(shelf, names[0], FILES[names[0]], 1_700_000_000)
    text_streams.start_letter_count_stream(spark, shelf, out, ckpt, available_now=True).awaitTermination()
    for i, n in enumerate(names[1:], start=1):
        write_text(shelf, n, FILES[n], 1_700_000_000 + i)
    text_streams.start_letter_count_stream(spark, shelf, out, ckpt, available_now=True).awaitTermination()
    got = rows_of(text_streams.read_letter_count_output(spark, out), ["letter", "count"])
    batch = spark.createDataFrame([(l,) for n in names for l in FILES[n]], "text string")
    assert got == rows_of(letters.count_letters(batch, "text"), ["letter", "count"])


def test_few_tasks_look_up_the_files_of_a_text_stream(spark):
    from streamlens.streaming.sources import text_files_stream
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(name, "10000")
    text_files_stream(spark, tempfile.mkdtemp(prefix="inbox-"))
    assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(name, "3")
    text_files_stream(spark, tempfile.mkdtemp(prefix="inbox-"))
    assert spark.conf.get(name) == "3"
    spark.conf.unset(name)


def test_letter_counts_keep_their_state_in_few_partitions(spark):
    shelf, out, ckpt = (tempfile.mkdtemp(prefix=f"few-{name}-") for name in ("shelf", "out", "ckpt"))
    write_text(shelf, "a.txt", ["abc"], 1_700_000_000)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    try:
        text_streams.start_letter_count_stream(spark, shelf, out, ckpt, available_now=True).awaitTermination()
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    assert len([part for part in os.listdir(f"{ckpt}/state/0") if part.isdigit()]) <= spark.sparkContext.defaultParallelism
    assert text_streams.read_letter_count_output(spark, out).count() == 3


def test_open_windows_are_kept_in_few_partitions(spark):
    """A micro-batch is small, so its shuffles have no more partitions than the session has cores."""
    root = tempfile.mkdtemp(prefix="few-partitions-")
    # Made-up places; the reading of the second second lets the first be processed.
    rows = [(f"Place {n}", n, 5, 6) for n in range(200)] + [("Oslo", 1, 7, 8)]
    land(spark, readings_df(spark, rows), f"{root}/in", "a.parquet", 1_700_000_000)
    query, _ = weather.start_weather_stream(spark, f"{root}/in", f"{root}/sink", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    state = f"{root}/checkpoint/panes/state/batch=0"
    assert 1 <= len([name for name in os.listdir(state) if name.endswith(".parquet")]) <= spark.sparkContext.defaultParallelism
