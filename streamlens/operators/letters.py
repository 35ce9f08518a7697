"""Character and letter frequency operators over a text column.

Counting explodes each text into code points inside one code-generated stage
(generate -> filter -> partial aggregate), so only one partial count per
distinct letter and task is shuffled, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import code_points, letters_of, upper_letter


def explode_letters(df: DataFrame, text_col: str = "text", keys: Sequence[str] = (),
                    out_col: str = "letter") -> DataFrame:
    """One row per BMP letter of ``text_col`` (as written), keeping ``keys``."""
    return df.select(*keys, F.explode(letters_of(F.col(text_col))).alias(out_col))


def count_letters(df: DataFrame, text_col: str = "text", keys: Sequence[str] = (),
                  map_distinct: bool = True) -> DataFrame:
    """Case-insensitive letter histogram: ``(*keys, letter, count)``.

    Letters are counted as written first, then each distinct letter is
    upper-cased with the simple one-to-one mapping and the counts are summed:
    the case mapping runs once per distinct letter instead of once per
    occurrence, and the second aggregate only sees (keys x distinct letters)
    rows. Null texts and empty lines add nothing. ``map_distinct=False``
    maps every occurrence and aggregates once, the form a streaming query
    (one stateful aggregate) needs.
    """
    if not map_distinct:
        letters = explode_letters(df, text_col, keys, "_ch")
        return (letters.groupBy(*keys, upper_letter(F.col("_ch")).alias("letter"))
                .agg(F.count(F.lit(1)).alias("count")))
    raw = (explode_letters(df, text_col, keys, "_ch")
           .groupBy(*keys, "_ch").agg(F.count(F.lit(1)).alias("_n")))
    return (raw.groupBy(*keys, upper_letter(F.col("_ch")).alias("letter"))
            .agg(F.sum("_n").alias("count")))


def letter_transform(text_col: str = "text"):
    """The letter count as a reusable ``df.transform`` step."""
    def apply(df: DataFrame) -> DataFrame:
        return count_letters(df, text_col)
    return apply


def count_per_element(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each value of ``col`` (per ``keys``): ``(*keys, col, count)``."""
    return df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("count"))


def count_characters(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Histogram of every code point exactly as written: ``(character, count)``."""
    chars = df.select(F.explode(code_points(F.col(text_col))).alias("character"))
    return count_per_element(chars, "character")


def character_occurrences(df: DataFrame, id_col: str = "line_id", text_col: str = "text",
                          value_col: str = "character") -> DataFrame:
    """One row per code point: ``(id, position 1-based, character)``."""
    exploded = df.select(F.col(id_col), F.posexplode(code_points(F.col(text_col))).alias("_pos", value_col))
    return exploded.select(id_col, (F.col("_pos") + 1).cast("int").alias("position"), value_col)


def upper_letter_map(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Each distinct letter as written with the letter it is counted as."""
    distinct = explode_letters(df, text_col).distinct()
    return distinct.select("letter", upper_letter(F.col("letter")).alias("upper_letter"))


def letter_shares(df: DataFrame, text_col: str = "text", key: str = "lang") -> DataFrame:
    """Letter counts per ``key`` with each letter's share of that key's letters."""
    counts = count_letters(df, text_col, [key])
    # The counts are already aggregated (keys x letters), so the per-key total
    # is a small window over a small table.
    total = F.sum("count").over(Window.partitionBy(key))
    return counts.select(key, "letter", "count", (F.col("count") / total).cast("double").alias("share"))
