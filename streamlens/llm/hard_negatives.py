"""Hard negatives: rows of other labels that score nearly as high as an anchor's own.

Each anchor first finds its best rows of the same label, its positives. For each positive it then
looks for the best rows of other labels whose score lies in a range below the positive's.

Both searches ask which rows reach a given inner product. Rows lie in length buckets, and a bucket
keeps a sorted list for each coordinate of its rows' directions. A score implies a
least cosine, and with it a range of feasible values for every coordinate. For the coordinates in which an
anchor is strongest, its focus, the rows within those ranges are intersected; only what remains is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.vector_arrays import matrix, products
from streamlens.session import written_table

# Rows and anchors that meet in one task at most.
SEGMENT_ROWS, ANCHOR_ROWS = 16_384, 4096

# Lengths in a bucket differ by this factor at most.
LENGTH_RATIO = 0.9

FOCUS = 5

# Rows scored first to learn what an anchor's best scores are at least.
PROBE_ROWS = 64

# Beyond this share of a bucket, scoring all of it is cheaper than picking rows.
DENSE_SHARE = 0.1


class _Bucket:
    """Rows ``start`` to ``end`` of an index, of similar length."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, start: int):
        self.rows, self.start, self.longest = rows, start, lengths[0]
        self.directions = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows by their value in one coordinate, and those values."""
        if coordinate not in self._lists:
            order = np.argsort(self.directions[:, coordinate])
            self._lists[coordinate] = order, self.directions[order, coordinate]
        return self._lists[coordinate]

    def probe(self, direction: np.ndarray) -> np.ndarray:
        """Rows that point the same way in the strongest coordinate."""
        strongest = int(np.abs(direction).argmax())
        order, _ = self._list(strongest)
        return order[-PROBE_ROWS:] if direction[strongest] > 0 else order[:PROBE_ROWS]

    def feasible(self, direction: np.ndarray, length: float, floor: float) -> np.ndarray | None:
        """The rows that may score ``floor`` or more; None stands for all of them."""
        if floor <= 0:
            return None
        # The slack keeps rounding from hiding a row that just reaches the floor.
        cosine = floor / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angle, width = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(angle + width, np.pi)) - 1e-9, np.cos(np.maximum(angle - width, 0)) + 1e-9
        spans = [np.searchsorted(self._list(int(f))[1], (a, b)) for f, a, b in zip(focus, low, high)]
        shortest = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        found = self._list(int(focus[shortest]))[0][slice(*spans[shortest])]
        for f, a, b in zip(focus, low, high):
            value = self.directions[found, f]
            found = found[(value >= a) & (value <= b)]
        return found


class LengthBuckets:
    """An index over vectors that finds those with a large inner product."""

    def __init__(self, rows: np.ndarray):
        lengths = np.linalg.norm(rows, axis=1)
        self.order = np.argsort(-lengths, kind="stable")
        rows, lengths = rows[self.order], lengths[self.order]
        self._buckets, start = [], 0
        while start < len(rows):
            end = max(start + 1, int(np.searchsorted(-lengths, -LENGTH_RATIO * lengths[start], "right")))
            self._buckets.append(_Bucket(rows[start:end], lengths[start:end], start))
            start = end

    def probe(self, anchor: np.ndarray) -> np.ndarray:
        """A few rows that are likely to score high."""
        bucket = self._buckets[0]
        return self.order[bucket.start + bucket.probe(anchor / max(np.linalg.norm(anchor), 1e-300))]

    def reaching(self, anchors: np.ndarray, floors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``anchor number, rows, scores``: together at least all rows that score an anchor's floor or more."""
        lengths = np.linalg.norm(anchors, axis=1)
        for bucket in self._buckets:
            places, dense = self.order[bucket.start:bucket.start + len(bucket.rows)], []
            for number, (anchor, length, floor) in enumerate(zip(anchors, lengths, floors)):
                found = bucket.feasible(anchor / max(length, 1e-300), length, floor)
                if found is None or len(found) > DENSE_SHARE * len(bucket.rows):
                    dense.append(number)
                elif len(found):
                    yield number, places[found], products(anchor[None], bucket.rows[found])[0]
            for at in range(0, len(dense), 256):
                block = dense[at:at + 256]
                yield from ((number, places, scores) for number, scores in zip(block, products(anchors[block], bucket.rows)))


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _positives(ids: np.ndarray, rows: np.ndarray, own: np.ndarray, anchors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """``anchor_id, positive_id, score`` of each anchor's best rows among ``rows`` of its label."""
    index = LengthBuckets(rows)
    floors = np.full(len(anchors), -np.inf)
    for number, anchor in enumerate(anchors if len(rows) > 4 * PROBE_ROWS else []):
        probe = index.probe(anchor)
        probe = probe[ids[probe] != own[number]]
        if len(probe) >= k:
            floors[number] = np.sort(products(anchor[None], rows[probe])[0])[-k]
    best: list[list[tuple[int, int]]] = [[] for _ in anchors]
    for number, places, scores in index.reaching(anchors, floors):
        other = ids[places] != own[number]
        places, scores = places[other], scores[other]
        first = _first(scores, ids[places], k)
        best[number] += zip((-scores[first]).tolist(), ids[places[first]].tolist())
    for anchor_id, found in zip(own.tolist(), best):
        yield from ((anchor_id, positive_id, -score) for score, positive_id in sorted(found)[:k])


def _negatives(index: LengthBuckets, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, own_labels: np.ndarray,
               ranges: list[list[tuple[int, int]]], k: int) -> Iterator[tuple[int, int, int, int]]:
    """``anchor number, range number, negative_id, score``: the best rows of other labels in each range."""
    floors = np.array([min((low for low, high in spans if low <= high), default=np.inf) for spans in ranges], float)
    for number, places, scores in index.reaching(anchors, floors):
        other = (labels[places] != own_labels[number]) & (scores >= floors[number])
        places, scores = places[other], scores[other]
        for span, (low, high) in enumerate(ranges[number]):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for place in inside[_first(scores[inside], ids[places[inside]], k)]:
                yield number, span, int(ids[places[place]]), int(scores[place])


def _meet(rows: DataFrame, anchors: DataFrame, pool: Column, search: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let every anchor meet all rows of its ``pool``, in groups of bounded size.

    Rows of a pool are dealt into segments and its anchors into parts; a group is one segment
    with one part. Small pools share groups.
    """
    sizes = written_table(rows.groupBy(pool.alias("pool")).agg(
        F.ceil(F.count("*") / SEGMENT_ROWS).alias("segments"), F.ceil(F.count_if("is_anchor") / ANCHOR_ROWS).alias("parts"),
        F.count("*").alias("rows")).where("parts > 0"), "pools")
    slots = max(1, -(-(sizes.agg(F.sum("rows")).first()[0] or 0) // SEGMENT_ROWS))

    def dealt(df: DataFrame, seeking: bool) -> DataFrame:
        own, other = ("parts", "segments") if seeking else ("segments", "parts")
        dealt_to = {own: F.pmod(F.xxhash64("vec_id"), F.col(own)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))}
        return (df.withColumn("pool", pool).join(sizes, "pool")
                .select(*df.columns, F.pmod(F.xxhash64("pool"), F.lit(slots)).alias("slot"), dealt_to["segments"].alias("segment"),
                        dealt_to["parts"].alias("part"), F.lit(seeking).alias("seeking")))

    met = dealt(rows.drop("is_anchor"), False).unionByName(dealt(anchors, True), allowMissingColumns=True)
    return met.groupBy("slot", "segment", "part").applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers as doubles); ``anchors`` is a condition on its
    rows. A negative scores between ``low_percent`` and ``high_percent`` of the positive's score, which
    leaves none for a negative one. Ranks start at 1; ties go to the smaller id. Rows with a null id, label or vector
    take no part; shorter vectors count as filled up with zeros. Rows that repeat an id are
    candidates of their own, but never positives of that id, and of repeated anchors the one with the
    smallest vector asks. An empty table gives no rows.
    """
    rows = written_table(vectors.where("vec_id is not null and label is not null and vector is not null").select(
        F.col("vec_id").cast("long"), "label", "vector", F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "labelled-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    asking = (rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("q"))
              .select("vec_id", "q.label", "q.vector"))

    def parts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table, np.ndarray, np.ndarray]:
        """The rows' ids, labels and vectors; the anchors, their labels and vectors."""
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        seeking = table["seeking"].to_numpy()
        indexed, asked = table.filter(pa.array(~seeking)), table.filter(pa.array(seeking))
        return (indexed["vec_id"].to_numpy(), label[~seeking], matrix(indexed["vector"], width),
                asked, label[seeking], matrix(asked["vector"], width))

    def find_positives(table: pa.Table) -> pa.Table:
        ids, labels, vectors_, asked, own_labels, queries = parts(table)
        own, found = asked["vec_id"].to_numpy(), []
        for label in np.unique(own_labels):
            same, mine = labels == label, own_labels == label
            if same.any():
                found += _positives(ids[same], vectors_[same], own[mine], queries[mine], positives)
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(table: pa.Table) -> pa.Table:
        ids, labels, vectors_, asked, own_labels, queries = parts(table)
        if not len(ids) or not len(queries):
            return _table([], ["anchor_id", "place", "negative_id", "negative_score"])
        own, scores = asked["vec_id"].to_pylist(), asked["scores"].to_pylist()
        ranges = [[(-(-low_percent * s // 100), high_percent * s // 100) for s in each] for each in scores]
        found = _negatives(LengthBuckets(vectors_), ids, labels, queries, own_labels, ranges, negatives)
        return _table([(own[number], place, negative_id, score) for number, place, negative_id, score in found],
                      ["anchor_id", "place", "negative_id", "negative_score"])

    def ranked(df: DataFrame, keys: list[str], score: str, ties: str, k: int, name: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), ties)
        return df.withColumn(name, F.row_number().over(order)).where(F.col(name) <= k)

    near = _meet(rows, asking, F.col("label"), find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = written_table(ranked(near, ["anchor_id"], "positive_score", "positive_id", positives, "place")
                         .withColumn("place", F.col("place").cast("long") - 1), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    far = _meet(rows, asking.join(scores, "vec_id"), F.lit(0), find_negatives,
                "anchor_id bigint, place bigint, negative_id bigint, negative_score bigint")
    return (ranked(far, ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank").join(near, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*rows) if rows else [[]] * len(names))})
