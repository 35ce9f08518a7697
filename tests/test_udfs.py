"""User-function surfaces equal their native counterparts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.text import code_points, has_prefix, lower_text
from streamlens.operators import greetings, statistics, udfs
from streamlens.operators.udfs import (Combiner, CountAndTruncatedMean, PythonFn, combine_per_key,
                                       flat_map_rows, map_filter_rows)

LINES = ["Hello there", "HELLO İZMİR", "hi", "", "hello", "\thello", "héllo", "hello 😀 world"]


def lines_df(spark):
    return spark.createDataFrame([(i, l) for i, l in enumerate(LINES)], "line_id long, line string")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_map_filter_defaults_equal_greeting_filter(spark):
    df = lines_df(spark)
    native = map_filter_rows(df, lower_text, lambda c: has_prefix(c, "hello"))
    python = map_filter_rows(df, PythonFn(str.lower), PythonFn(lambda s: s.startswith("hello")))
    assert bag(native) == bag(python) == bag(greetings.review_greetings(df))


def test_flat_map_python_equals_native(spark):
    df = lines_df(spark)
    native = flat_map_rows(df, code_points)
    python = flat_map_rows(df, PythonFn(list, T.StringType()))
    assert bag(native) == bag(python)
    rebuilt = {}
    for r in sorted(native.collect(), key=lambda r: (r.line_id, r.position)):
        rebuilt[r.line_id] = rebuilt.get(r.line_id, "") + r.value
    assert rebuilt == {i: l for i, l in enumerate(LINES) if l}


def readings(spark):
    rows = [("A", 5), ("A", -8), ("B", 2**31 - 1), ("B", 2**31 - 1), ("C", -7), ("C", 0), (None, 1), ("A", None)]
    return spark.createDataFrame(rows * 3, "location string, temperature int")


def test_default_combiner_equals_keyed_statistics(spark):
    df = readings(spark)
    want = bag(statistics.keyed_statistics(df))
    for parts in (1, 3, 7):
        assert bag(combine_per_key(df.repartition(parts), CountAndTruncatedMean())) == want


class MinMax(Combiner):
    accumulator_schema = "lo long, hi long"
    output_schema = "lo long, hi long"

    def create(self):
        return (None, None)

    def add(self, acc, v):
        lo, hi = acc
        return (v if lo is None else min(lo, v), v if hi is None else max(hi, v))

    def merge(self, a, b):
        lo = [x for x in (a[0], b[0]) if x is not None]
        hi = [x for x in (a[1], b[1]) if x is not None]
        return (min(lo) if lo else None, max(hi) if hi else None)

    def extract(self, acc):
        return acc


def test_custom_combiner_equals_native_min_max(spark):
    df = readings(spark).repartition(4)
    got = bag(combine_per_key(df, MinMax()))
    want = bag(df.where(F.col("location").isNotNull() & F.col("temperature").isNotNull())
               .groupBy("location").agg(F.min("temperature").cast("long"), F.max("temperature").cast("long")))
    assert got == want


@pytest.mark.parametrize("held", [1, 3, 100_000])
def test_combiner_passes_on_what_it_cannot_hold(spark, monkeypatch, held):
    """One key has most of the rows; accumulators are passed on after every batch of ten rows."""
    monkeypatch.setattr(udfs, "HELD_KEYS", held)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = [("hot" if i % 4 else f"k{i % 7}", -i) for i in range(400)] + [(None, 1), ("k0", None)]
        frame = spark.createDataFrame(rows, "location string, temperature int").repartition(3)
        got = {r.location: (r["count"], r.average_temperature) for r in combine_per_key(frame, CountAndTruncatedMean()).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    values = {}
    for place, t in rows:
        if place is not None and t is not None:
            values.setdefault(place, []).append(t)
    assert got == {place: (len(v), -(-sum(v) // len(v))) for place, v in values.items()}
