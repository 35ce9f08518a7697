"""Pane lines written into per-window shard files come back whole."""

import os
from collections import Counter, defaultdict

from streamlens.plans import weather_queries
from streamlens.streaming import weather_files
from tests.conftest import data_root


def test_windowed_pane_files_round_trip(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    written = weather_queries.windowed_pane_files(spark, data_dir).collect()
    history = weather_queries.pane_history(spark, data_dir).collect()
    key = ("location", "window_start", "window_end", "pane_index", "timing")
    expected = Counter(tuple(r[k] for k in key) + (f"{r.location},{r['count']},{r.average_temperature}",)
                       for r in history)
    assert Counter(tuple(r[k] for k in key) + (r.line,) for r in written) == expected
    shards = defaultdict(set)
    for r in written:
        assert r.shard in (0, 1)
        shards[(r.window_start, r.pane_index)].add(r.shard)
    assert all(1 <= len(s) <= 2 for s in shards.values())


def test_late_panes_of_several_batches_share_two_files(spark, tmp_path):
    """Pane lines (made up) that arrive in four deliveries end in at most two files per window and index."""
    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    deliveries = [("a", 0, ["Ost,1", "West,5"]), ("b", 12, ["Ost,3"]), ("c", 2, ["Ost,5"]), ("d", 3, ["West,7", "bad"])]
    for name, second, lines in deliveries:
        path = landing / f"weather-input-{name}.txt"
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + second, 1_700_000_000 + second))
        query, step = weather_files.start_weather_file_job(
            spark, str(landing), str(out), str(tmp_path / "bad"), str(tmp_path / "ckpt"), available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    step.processor.finish()
    written = weather_files.read_pane_files(spark, str(out)).collect()
    assert sorted((r.pane_index, r.timing, r.line) for r in written) == [
        (0, "on_time", "Ost,1,1"), (0, "on_time", "Ost,1,3"), (0, "on_time", "West,1,5"), (1, "late", "Ost,2,3"),
        (1, "late", "West,2,6")]
    files = Counter(path.parent.parent for path in out.rglob("part-*"))
    assert max(files.values()) <= 2
