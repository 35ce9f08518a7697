"""Mix sources to target weights.

Every source gets a share of the corpus in words; a source too small for its
share is repeated up to a limit and the rest of its share goes to the others.
Which documents make up a share is decided by a hash of their id: the words of
each source are summed per hash bucket, the bucket in which the running total
crosses the share is split into finer buckets, and so on, until one threshold
per source remains. Documents below it are taken once more than those above.
Nothing is sorted, and the same documents are taken in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import written_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

# A threshold is found in LEVELS steps of BITS hash bits each: 2**48 values
# separate the documents of even the largest source.
LEVELS, BITS = 4, 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: how many words the mix takes of each source.

    Sources in code-point order, null last, take the weights in turn. Targets
    add up to the size of the whole corpus; none exceeds ``max_repeats`` times
    its source. The shares are a water level: with sources ordered by the level
    at which they reach their limit, the first k are full and the rest share
    what is left by weight. One row per source goes through the ordered
    windows; the documents do not.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sources
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (place % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_repeats))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    # The level rises while full sources are set aside and falls again once one
    # that has room is, so the greatest is the one that holds.
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target")))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned(F.col("hash"), 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, prefix, missing``: the hash prefix at which the words of a
    source reach its ``budget``, and the words still missing before it."""
    inside, found = sized, budgets.select("source", F.lit(0).cast("long").alias("prefix"),
                                          F.col("budget").alias("missing"))
    for level in range(LEVELS):
        histogram = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = (histogram.withColumn("upto", running).alias("h")
                    .join(found.alias("f"), F.col("h.source").eqNullSafe(F.col("f.source")))
                    .where(F.col("upto") > F.col("missing"))
                    .groupBy("f.source")
                    .agg(F.min_by(F.struct("prefix", "bucket", (F.col("missing") - F.col("upto") + F.col("words"))
                                           .alias("missing")), "bucket").alias("at")))
        found = written_table(crossing.select(
            "source", (F.shiftleft("at.prefix", BITS) + F.col("at.bucket")).alias("prefix"), "at.missing"),
            "mix-thresholds")
        inside = (sized.alias("d").join(found.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source")))
                  .where(F.shiftrightunsigned("hash", 64 - BITS * (level + 1)) == F.col("prefix"))
                  .select("d.*"))
    return found


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``doc_id, size, source_size, target, repeats`` for every row of ``docs``.

    ``repeats`` is how often the mix holds the document, 0 to ``max_repeats``.
    The words a source gives differ from its target by at most half of the one
    document at its threshold. Null and empty texts have size 0 and count as taken or not
    like others; a null source is a source of its own; rows that repeat a
    ``doc_id`` are taken or left together. An empty table gives no rows.
    """
    sized = written_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                      F.xxhash64("doc_id").alias("hash")), "mix-sizes")
    whole = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(max_repeats))
    targets = written_table(
        source_targets(sized, weights, max_repeats)
        .withColumn("whole", F.coalesce(F.when(F.col("source_size") > 0, whole), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    cut = _thresholds(sized, targets)
    plan = targets.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
        "t.source", "source_size", "target", "whole", "prefix", "missing")
    prefix = F.shiftrightunsigned("hash", 64 - BITS * LEVELS)
    once_more = (prefix < F.col("prefix")) | ((prefix == F.col("prefix")) & (F.col("missing") * 2 >= F.col("size")))
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target",
                    F.least(F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int"), F.lit(max_repeats))
                    .cast("int").alias("repeats")))


def mixed_corpus(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    taken = mix_sources(docs, weights, max_repeats).where("repeats > 0").groupBy("doc_id").agg(
        F.max("repeats").alias("repeats"))
    return (docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
            .select(F.inline(F.array_repeat(F.struct("d.*"), F.col("t.repeats")))))
