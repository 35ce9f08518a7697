"""User-function surfaces: map/filter, flat map and combine-per-key.

Each accepts either a Column function (kept in the JVM, the fast path) or a
plain Python function, which is vectorised through Arrow as a Pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnFn = Callable[[Column], Column]

# Accumulators or results that a task of ``combine_per_key`` holds at most, besides those of one input batch.
HELD_KEYS = 100_000


@dataclass(frozen=True)
class PythonFn:
    """A plain Python function of one value, with the Spark type it returns."""
    fn: Callable[[Any], Any]
    return_type: T.DataType = T.StringType()


def _as_column_fn(f: ColumnFn | PythonFn) -> ColumnFn:
    if isinstance(f, PythonFn):
        py, rtype = f.fn, f.return_type

        @F.pandas_udf(rtype)
        def vectorised(s: pd.Series) -> pd.Series:
            return s.map(lambda v: None if v is None else py(v))

        return lambda c: vectorised(c)
    return f


def map_rows(df: DataFrame, f: ColumnFn | PythonFn, col: str = "line",
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``(*keep, f(col))`` for every row: a one-to-one user function."""
    return df.select(*keep, _as_column_fn(f)(F.col(col)).alias(col))


def filter_rows(df: DataFrame, p: ColumnFn | PythonFn, col: str = "line") -> DataFrame:
    """Rows where the user predicate ``p(col)`` holds."""
    predicate = p if not isinstance(p, PythonFn) else _as_column_fn(PythonFn(p.fn, T.BooleanType()))
    return df.where(predicate(F.col(col)))


def map_filter_rows(df: DataFrame, f: ColumnFn | PythonFn, p: ColumnFn | PythonFn,
                    col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``(*keep, f(col))`` for every row where ``p(f(col))`` holds."""
    return filter_rows(map_rows(df, f, col, keep), p, col)


def flat_map_rows(df: DataFrame, g: ColumnFn | PythonFn, col: str = "line",
                  keep: tuple[str, ...] = ("line_id",), value_col: str = "value") -> DataFrame:
    """One row per value of ``g(col)``: ``(*keep, position 1-based, value)``."""
    if isinstance(g, PythonFn):
        g = _as_column_fn(PythonFn(g.fn, T.ArrayType(g.return_type)))
    exploded = df.select(*keep, F.posexplode(g(F.col(col))).alias("_pos", value_col))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), value_col)


class Combiner:
    """A user aggregate: ``create`` an empty accumulator, ``add`` one value,
    ``merge`` two accumulators and ``extract`` the result.

    Accumulators and results are tuples matching ``accumulator_schema`` and
    ``output_schema`` (Spark DDL strings). ``add_values`` may be overridden
    with a vectorised fold over a Pandas Series.
    """

    accumulator_schema: str = ""
    output_schema: str = ""

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, value: Any) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    def extract(self, acc: tuple) -> tuple:
        raise NotImplementedError

    def add_values(self, acc: tuple, values: pd.Series) -> tuple:
        for v in values:
            acc = self.add(acc, v)
        return acc


def truncate_toward_zero(total: int, count: int) -> int:
    q = abs(total) // count
    return q if total >= 0 else -q


class CountAndTruncatedMean(Combiner):
    """64-bit sum and count; extracts the count and the sum over count
    truncated toward zero."""

    accumulator_schema = "sum long, count long"
    output_schema = "count long, average_temperature int"

    def create(self):
        return (0, 0)

    def add(self, acc, value):
        return (acc[0] + int(value), acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def extract(self, acc):
        return (acc[1], truncate_toward_zero(acc[0], acc[1]))

    def add_values(self, acc, values):
        return (acc[0] + int(values.astype("int64").sum()), acc[1] + int(values.size))


def combine_per_key(df: DataFrame, combiner: Combiner, key: str = "location",
                    value: str = "temperature") -> DataFrame:
    """Run ``combiner`` per ``key`` over non-null values.

    Each input partition folds its rows into one accumulator per key, so only
    accumulators are shuffled; whenever it holds ``HELD_KEYS`` of them it passes them on
    and starts anew. The accumulators of a key then follow each other in sorted order and are merged
    one by one. Neither many keys nor a hot key takes more memory.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    key_type = rows.schema[key].dataType.simpleString()
    acc_schema = T.StructType.fromDDL(combiner.accumulator_schema)
    acc_fields = [f.name for f in acc_schema.fields]
    partial_schema = f"{key} {key_type}, {combiner.accumulator_schema}"
    out_fields = [f.name for f in T.StructType.fromDDL(combiner.output_schema).fields]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        accs: dict[Any, tuple] = {}
        for pdf in batches:
            for k, values in pdf.groupby(key, sort=False)[value]:
                accs[k] = combiner.add_values(accs.get(k, combiner.create()), values)
            if len(accs) >= HELD_KEYS:
                yield partials_of(accs)
                accs = {}
        if accs:
            yield partials_of(accs)

    def partials_of(accs: dict[Any, tuple]) -> pd.DataFrame:
        return pd.DataFrame([(k, *acc) for k, acc in accs.items()], columns=[key, *acc_fields])

    def merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        rows_ = (row for pdf in batches for row in pdf.itertuples(index=False, name=None))
        done = []
        for k, parts in groupby(rows_, key=lambda row: row[0]):
            done.append((k, *combiner.extract(reduce(combiner.merge, (part[1:] for part in parts), combiner.create()))))
            if len(done) >= HELD_KEYS:
                yield pd.DataFrame(done, columns=[key, *out_fields])
                done = []
        if done:
            yield pd.DataFrame(done, columns=[key, *out_fields])

    partials = rows.mapInPandas(fold, partial_schema)
    return (partials.repartition(key).sortWithinPartitions(key)
            .mapInPandas(merge_sorted, f"{key} {key_type}, {combiner.output_schema}"))
