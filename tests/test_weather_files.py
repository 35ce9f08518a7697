"""The batch and folder-watching weather jobs on a hand-made landing folder."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from streamlens.plans import jobs
from streamlens.streaming import weather_files

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC


def write(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(l + "\n" for l in lines))
    os.utime(path, (mtime, mtime))


def landing():
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "weather-input-1.txt", ["London,15", "Berlin,25", "location,temperature", "London,18"], T0 + 1)
    write(folder, "weather-input-2.txt", ["London,8", "Oslo,-3", "Oslo,-4"], T0 + 12)
    write(folder, "weather-input-3.csv", ["London,100"], T0 + 2)
    write(folder, "WEATHER-INPUT-4.txt", ["London,100"], T0 + 3)
    write(folder, "weather-input-5.txt.tmp", ["London,100"], T0 + 4)
    return folder


def test_batch_job(spark):
    folder, work = landing(), tempfile.mkdtemp(prefix="out-")
    stats = jobs.weather_statistics_batch_job(spark, folder, f"{work}/out", f"{work}/quarantine")
    assert sorted(r.line for r in stats.collect()) == ["Berlin,1,25", "London,1,8", "London,2,16", "Oslo,2,-3"]
    bad = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(os.path.basename(r.file_path), r.line_no, r.line, r.reason) for r in bad] == \
        [("weather-input-1.txt", 3, "location,temperature", "not_integer")]
    written = spark.read.text(f"{work}/out/lines").collect()
    assert sorted(r.value for r in written) == sorted(r.line for r in stats.collect())


def test_folder_watch_job(spark):
    folder, work = tempfile.mkdtemp(prefix="watched-"), tempfile.mkdtemp(prefix="watch-out-")
    source = landing()
    out, quarantine, ckpt = f"{work}/out", f"{work}/quarantine", f"{work}/ckpt"
    query, step = weather_files.start_weather_file_job(spark, folder, out, quarantine, ckpt,
                                                       poll="100 milliseconds")
    try:
        # Deliveries: file 1 (and the files to skip), then file 2 with a late London reading.
        for name in sorted(os.listdir(source)):
            if name != "weather-input-2.txt":
                os.rename(os.path.join(source, name), os.path.join(folder, name))
        query.processAllAvailable()
        os.rename(os.path.join(source, "weather-input-2.txt"), os.path.join(folder, "weather-input-2.txt"))
        query.processAllAvailable()
        # Event time 5 s arriving at W = 12 s: late for [0, 10), within the 20 s lateness.
        write(folder, "weather-input-6.txt", ["London,20"], T0 + 5)
        query.processAllAvailable()
    finally:
        query.stop()
    step.processor.finish()
    panes = weather_files.read_pane_files(spark, out).collect()
    got = Counter((r.window_start.second, r.pane_index, r.timing, r.line) for r in panes)
    # File 2 (event time 12 s) arrives after W = 1 s: on time for [10, 20).
    assert got == Counter([(0, 0, "on_time", "London,2,16"), (0, 0, "on_time", "Berlin,1,25"),
                           (0, 1, "late", "London,3,17"),
                           (10, 0, "on_time", "London,1,8"), (10, 0, "on_time", "Oslo,2,-3")])
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(3, "not_integer")]


def lines_and_runs(spark, ckpt):
    return {(r.file_path, r.lines, r.run) for r in weather_files.read_file_log(spark, f"{ckpt}/files").collect()}


def test_timed_runs_read_each_file_once(spark):
    folder, work = landing(), tempfile.mkdtemp(prefix="timed-")
    os.makedirs(f"{folder}/north")
    args = folder, f"{work}/out", f"{work}/quarantine", f"{work}/ckpt"
    weather_files.run_weather_file_job(spark, *args, wait_seconds=8)
    assert lines_and_runs(spark, f"{work}/ckpt") == {("weather-input-1.txt", 4, 1), ("weather-input-2.txt", 3, 1)}
    # A path that was read arrives again; another file has the same name in another folder.
    write(folder, "weather-input-1.txt", ["London,99"], T0 + 40)
    write(f"{folder}/north", "weather-input-1.txt", ["Oslo,7"], T0 + 13)
    step = weather_files.run_weather_file_job(spark, *args, wait_seconds=8)
    step.processor.finish()
    assert lines_and_runs(spark, f"{work}/ckpt") == {
        ("weather-input-1.txt", 4, 1), ("weather-input-2.txt", 3, 1), ("north/weather-input-1.txt", 1, 2)}
    panes = Counter((r.window_start.second, r.pane_index, r.line) for r in weather_files.read_pane_files(spark, f"{work}/out").collect())
    assert panes == Counter([(0, 0, "London,2,16"), (0, 0, "Berlin,1,25"), (10, 0, "London,1,8"), (10, 0, "Oslo,3,0")])


def test_replayed_files_of_equal_names_and_unknown_ones(spark):
    folder, work = landing(), tempfile.mkdtemp(prefix="replay-")
    os.makedirs(f"{folder}/north")
    write(f"{folder}/north", "weather-input-1.txt", ["Oslo,7"], T0 + 3)
    times = {"weather-input-1.txt": 2, "north/weather-input-1.txt": 3, "weather-input-2.txt": 14}
    arrivals = spark.createDataFrame([(name, T0 + s) for name, s in times.items()], "file_path string, s long").selectExpr(
        "file_path", "timestamp_seconds(s) AS arrived_at")

    def replay(name, arrivals):
        query, step = weather_files.start_weather_file_job(spark, folder, f"{work}/{name}/out", f"{work}/{name}/bad", f"{work}/{name}/ckpt",
                                                           available_now=True, arrivals=arrivals)
        query.awaitTermination()
        step.processor.finish()
        return sorted(r.line for r in weather_files.read_pane_files(spark, f"{work}/{name}/out").collect())

    assert replay("known", arrivals) == ["Berlin,1,25", "London,1,8", "London,2,16", "Oslo,1,7", "Oslo,2,-3"]
    with pytest.raises(StreamingQueryException, match="no arrival time is known for north/weather-input-1.txt"):
        replay("unknown", arrivals.where("file_path not like 'north%'"))


def test_watch_lists_files_across_restarts(spark):
    folder, work = landing(), tempfile.mkdtemp(prefix="log-")

    def watch():
        weather_files.start_file_watch(spark, folder, f"{work}/log", f"{work}/ckpt", available_now=True).awaitTermination()
        return {(r.file_path, r.modified_at.timestamp() - T0, r.lines) for r in weather_files.read_file_log(spark, f"{work}/log").collect()}

    assert weather_files.read_file_log(spark, f"{work}/log").count() == 0
    first = {("weather-input-1.txt", 1, 4), ("weather-input-2.txt", 12, 3)}
    assert watch() == first
    write(folder, "weather-input-1.txt", ["again"], T0 + 50)
    write(folder, "weather-input-7.txt", [""], T0 + 51)
    assert watch() == first | {("weather-input-7.txt", 51, 1)}


class BusyWatch:
    """A watch whose looks at the folder follow each other without a rest, after ``batches`` micro-batches."""

    def __init__(self, batches):
        self.polls, self.batches, self.isActive = 0, batches, True

    def awaitTermination(self, timeout):
        return False

    @property
    def status(self):
        self.polls += 1
        assert self.polls < 50, "the run does not end"
        return {"isTriggerActive": True, "isDataAvailable": self.polls <= 3 * self.batches}

    @property
    def lastProgress(self):
        return {"batchId": self.polls // 3} if self.polls >= 3 else None

    def stop(self):
        self.isActive = False

    def exception(self):
        return None


@pytest.mark.parametrize("batches, polls", [(0, 1), (1, 3), (1000, 3)])
def test_a_run_ends_though_the_watch_never_rests(batches, polls):
    """It ends behind the micro-batch it is at, or at once if there is none."""
    query = BusyWatch(batches)
    weather_files.run_for(query, 0)
    assert not query.isActive and query.polls == polls
