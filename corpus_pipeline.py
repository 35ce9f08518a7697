"""Prepare a corpus for training: filter, deduplicate, clean, mix and pack documents.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes each stage's result
as Parquet to the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import jaccard_join, mixing, packing, quality, secret_scan
from streamlens.llm.queries import tokenizer_file
from streamlens.session import written_table
from streamlens.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; without labels, none.

    Null and empty texts are scored like others, repeated rows each."""
    labelled = read_table(spark, data_dir, "documents")
    model = quality.train_quality(labelled, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).where("score >= 0.5").drop("score")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id.

    Texts without words have no copies, so null and empty ones all stay, as do rows that repeat an id."""
    classes = jaccard_join.similar_texts(docs)
    kept = written_table(classes.where("doc_id = component_id or doc_id is null").select("doc_id").distinct(), "kept-documents")
    return docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace leaked secrets in the texts; no document goes, and null and empty texts stay as they are."""
    findings = written_table(secret_scan.find_candidates(docs, path="source"), "findings")
    forest = secret_scan.train_forest(secret_scan.certain_labels(findings), secret_scan.common_words(F.col("text"), docs=docs))
    return secret_scan.mask_secrets(docs, secret_scan.judge(findings, forest))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight; documents may repeat. A null source counts as one source."""
    return mixing.mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; null and empty texts are an end-of-text token."""
    return packing.packed_digest(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate join", keep_one_of_each_class),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
