"""Hard negatives against brute force over all pairs, with ties, odd rows and small groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import hard_negatives as hn


def brute_force(rows, anchors):
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scores = {i: int(v @ vector) for i, (_, v) in rows.items() if i != a}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in best if rows[i][0] == label][:5]:
            near = [i for i in best if rows[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near[:3], 1)}
    return out


@pytest.mark.parametrize("segment", [16_384, 150])
def test_equals_brute_force(spark, monkeypatch, segment):
    """Vectors around a few centres, of three lengths; many are equal, and one label is rare."""
    monkeypatch.setattr(hn, "SEGMENT_ROWS", segment)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hn, "PROBE_ROWS", 12)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 10)) * 20
    vectors = np.floor((centres[draw.integers(0, 6, 600)] + draw.normal(size=(600, 10)) * 4) * draw.choice([1, 1, 3, 0.2], 600)[:, None])
    vectors[100:140], vectors[7], vectors[50] = vectors[100], 0, 0
    labels = draw.integers(0, 4, 600).tolist()
    labels[20] = 9
    rows = {i: (labels[i], v) for i, v in enumerate(vectors)}
    odd = [(1000, None, [1.0] * 10), (1010, 1, None), (None, 1, [1.0] * 10)]
    frame = spark.createDataFrame([*((i, label, v.tolist()) for i, (label, v) in rows.items()), *odd],
                                  "vec_id long, label int, vector array<double>").repartition(3)
    got = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == brute_force(rows, range(0, 600, 10))
    assert len(got) == len({tuple(r) for r in got}) > 100


def test_rows_outside_the_feasible_ranges_are_not_scored():
    draw = np.random.default_rng(5)
    centres = np.eye(16) * 1000
    rows = np.floor(np.repeat(centres, 100, axis=0) + draw.normal(size=(1600, 16)) * 5)
    (number, places, scores), = hn.LengthBuckets(rows).reaching(rows[:1], np.array([900_000.0]))
    assert number == 0 and sorted(places) == list(range(100)) and (scores == rows[places] @ rows[0]).all()


def test_no_rows_and_single_labels(spark):
    schema = "vec_id long, label int, vector array<double>"
    assert hn.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") >= 0).count() == 0
    alone = spark.createDataFrame([(i, i, [1.0, 2.0]) for i in range(5)], schema)
    assert hn.hard_negatives(alone, F.col("vec_id") >= 0).count() == 0
