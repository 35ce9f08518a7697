"""Queries over the corpus (``corpus_lines``) and message lines (``greeting_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import code_points, has_prefix, lower_text
from streamlens.operators import greetings, letters
from streamlens.operators.udfs import flat_map_rows, map_filter_rows
from streamlens.sources.tables import read_table


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "greeting_lines")


def letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive letter histogram of the corpus."""
    return letters.count_letters(_corpus(spark, data_dir), "text")


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of every code point of the corpus, exactly as written."""
    return letters.count_characters(_corpus(spark, data_dir), "text")


def character_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per code point of every corpus line, with its 1-based position."""
    return letters.character_occurrences(_corpus(spark, data_dir), "line_id", "text")


def upper_letter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct corpus letter with the upper-case letter it counts as."""
    return letters.upper_letter_map(_corpus(spark, data_dir), "text")


def letter_counts_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return letters.count_letters(_corpus(spark, data_dir), "text", ["lang"])


def letter_counts_by_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    # A document holds few of each letter: mapping every occurrence saves a second shuffle.
    return letters.count_letters(_corpus(spark, data_dir), "text", ["doc_id"], map_distinct=False)


def letter_share_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter frequency profile per declared language."""
    return letters.letter_shares(_corpus(spark, data_dir), "text", "lang")


def composite_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same reusable letter-count transform over two text sources."""
    corpus = _corpus(spark, data_dir).select(F.col("text"))
    messages = _messages(spark, data_dir).select(F.col("line").alias("text"))
    step = letters.letter_transform("text")
    return (corpus.transform(step).select(F.lit("corpus_lines").alias("source"), "letter", "count")
            .unionByName(messages.transform(step).select(F.lit("greeting_lines").alias("source"),
                                                          "letter", "count")))


def udtf_character_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat-map surface with its default function: a line's code points."""
    return flat_map_rows(_messages(spark, data_dir), code_points, "line", ("line_id",), "value")


def lower_case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.lower_lines(_messages(spark, data_dir))


def hello_prefix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.prefix_lines(_messages(spark, data_dir))


def greeting_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.review_greetings(_messages(spark, data_dir))


def greeting_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.greeting_frequencies(_messages(spark, data_dir))


def greeting_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.greeting_counts_per_file(_messages(spark, data_dir))


def greeting_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.greeting_counts_per_window(_messages(spark, data_dir))


def udf_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map-then-filter surface with its defaults: lower-case, then keep 'hello…'."""
    return map_filter_rows(_messages(spark, data_dir), lower_text, lambda c: has_prefix(c, "hello"))


def text_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every message line as sharded text files and read them back."""
    from streamlens.session import scratch_dir
    from streamlens.sources.text_files import write_lines

    folder = scratch_dir(spark, "text-roundtrip")
    write_lines(_messages(spark, data_dir), folder, "line")
    return spark.read.text(folder).select(F.col("value").alias("line"))
