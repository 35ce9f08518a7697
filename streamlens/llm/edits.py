"""Edited versions of documents, for measuring how fingerprints react to edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import written_table


def _successors(ids: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id`` in ascending order of ids, the first one following the last.

    The ids are dealt into ranges, each ordered by one task; only the first id of
    every range meets the others.
    """
    ranged = written_table(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "doc-order")
    ends = Window.orderBy("part")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(ends),
                                              F.min("first").over(Window.partitionBy())).alias("after"))
    return (ranged.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
            .join(firsts, "part").select("doc_id", "n_chars", F.coalesce("next_id", "after").alias("next_id")))


def half_replaced(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id, edited``: each text with its second half replaced.

    The last ``floor(n / 2)`` characters of a text of ``n`` give way to as many from
    the start of the document with the next higher id (or to all of them, if
    it has fewer). Only the halves that are needed are shuffled. Ids must be unique
    and not null; null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    order = written_table(_successors(docs.select("doc_id", F.length("text").alias("n_chars"))), "doc-successors")
    needed = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("owner"),
                          F.floor(F.col("n_chars") / 2).cast("int").alias("needed"))
    heads = docs.join(needed, "doc_id").select(
        F.col("owner").alias("doc_id"), F.col("doc_id").alias("next_id"),
        F.expr("left(text, needed)").alias("head"))
    kept = docs.select("doc_id", F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))").alias("kept"))
    return kept.join(heads, "doc_id").select("doc_id", "next_id", F.concat("kept", "head").alias("edited"))
