"""Epoch-aligned tumbling windows and integer statistics helpers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(size: timedelta | int | float) -> int:
    """A window size as microseconds (numbers are seconds)."""
    if isinstance(size, timedelta):
        return int(size / timedelta(microseconds=1))
    return int(round(size * 1_000_000))


def window_start(ts: Column, size: timedelta | int | float) -> Column:
    """Start of the half-open window ``[start, start+size)`` holding ``ts``,
    aligned to 1970-01-01 00:00 UTC."""
    us = to_micros(size)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(us)))


def window_end(start: Column, size: timedelta | int | float) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(to_micros(size)))


def truncating_mean(total: Column, count: Column) -> Column:
    """Exact ``total / count`` truncated toward zero, as int (-7 / 2 is -3).

    ``div`` is Spark's integral division on longs; it truncates toward zero,
    unlike ``floor`` of a floating mean, and stays exact for any 64-bit sum.
    """
    return F.call_function("div", total.cast("long"), count.cast("long")).cast("int")
