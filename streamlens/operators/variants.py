"""Spelling variants of a key: values that differ only in case, surrounding
blanks or Unicode normal form.

Statistics group locations exactly as written, so 'Oslo', 'OSLO', 'Oslo '
and a decomposed 'Oslo' are four keys. This report lists such families so
the feed can be fixed. Values are counted first (a partial aggregate, so a
hot value costs one row per task); the Unicode normalisation, the only
Python step, then runs over the distinct values alone.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def folded(values: pd.Series) -> pd.Series:
    """Each value with its case folded (so that ``ß`` equals ``SS``), in canonical composition (NFC)."""
    return values.map(lambda v: None if v is None else unicodedata.normalize(
        "NFC", unicodedata.normalize("NFC", v).casefold()))


def variant_key(col):
    """Comparison key: case-folded NFC without leading or trailing blanks and tabs."""
    return F.regexp_replace(folded(col), r"\A[ \t]+|[ \t]+\z", "")


def spelling_variants(df: DataFrame, col: str = "location") -> DataFrame:
    """Every spelling of every family with two or more spellings:
    ``(key, col, count, variants, preferred)`` where ``preferred`` is the
    family's most frequent spelling (ties: the smallest)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    keyed = counts.withColumn("key", variant_key(F.col(col)))
    family = Window.partitionBy("key")
    out = keyed.select("key", col, "count", F.count(F.lit(1)).over(family).cast("int").alias("variants"),
                       F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).over(family).alias("preferred"))
    return out.where(F.col("variants") > 1)
