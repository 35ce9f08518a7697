"""One function per query, ``(spark, data_dir) -> DataFrame``, over whole tables.

Each applies an operator of this package and derives a digest of its result:
sizes, checksums and numbers in place of texts and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import (bitplanes, edits, fill_in_middle, fingerprints, hard_negatives, jaccard_join, mixing, mixture_packing,
                            packing, quality, secret_scan, topk_search, warc)
from streamlens.llm import personal_data as personal_data_spans
from streamlens.llm.vector_arrays import quantized
from streamlens.session import scratch_dir, written_table
from streamlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and digest each one's ids."""
    path = scratch_dir(spark, "token-files")
    bitplanes.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, path)
    return bitplanes.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return topk_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.packed_digest(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited version and how alike they are."""
    docs = read_table(spark, data_dir, "documents")
    own = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                      fingerprints.fingerprint(F.col("text")).alias("own"))
    edited = edits.half_replaced(docs).select(
        "doc_id", "next_id", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("edited")).alias("edited"))
    own = written_table(own, "fingerprints")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return (own.join(edited, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next")))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to."""
    return jaccard_join.similar_texts(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the four basic kinds."""
    found = personal_data_spans.find_personal_data(read_table(spark, data_dir, "documents"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents from a model fitted on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.train_quality(docs, labels)
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a leaked secret in the documents, with the forest's verdict.

    The tables hold no labelled findings, so the forest learns from those
    that a rule can label for certain.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = written_table(secret_scan.find_candidates(docs, path="source"), "findings")
    model = secret_scan.train_forest(secret_scan.certain_labels(findings), secret_scan.common_words(F.col("text"), docs=docs))
    return secret_scan.judge(findings, model).select(
        "doc_id", "place", "part", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"),
        "score", "is_secret")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back and report each page's record."""
    path = scratch_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", moved.alias("label"), quantized(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def middle_filled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, and the text rebuilt from that."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, each with the mixture of the whole corpus."""
    packed = mixture_packing.pack_mixture(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
