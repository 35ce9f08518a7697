"""Join texts whose word-shingle sets have a Jaccard similarity of 0.75 or more.

The join is exact and works with a token-group matrix. Similar texts are put
into groups; the matrix says which tokens (shingles) occur in which group, that
is, it holds each group's token union. How many tokens a text shares with a
group's union bounds its overlap with every member, so only groups that reach
the bound are opened and compared text by text.

Three things keep the matrix small and the comparisons few:

* Texts with equal sets count once.
* Two sets that are similar enough share a token among the first quarter of
  their tokens in any fixed order, and each further token looked at must be shared
  too. The matrix therefore needs some 30 per cent of the tokens only, and the
  overlap it must show grows with the size of a text. The order puts rare tokens
  first; passages that many documents repeat then hardly ever bring texts
  together. Frequencies come from a table of hashed counters of fixed size over
  all texts: a rough count costs time, never a link.
* Each text is first compared with the best connected text near it. Those that
  match form a group with it, known to belong together, and are never compared
  with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components
from streamlens.llm.shingles import mix, shingle_sets
from streamlens.session import written_table

# Similarity threshold in per cent.
PERCENT = 75

# Tokens looked at beyond the first quarter, in per cent of a set.
EXTRA = 5

# Counters of the frequency table. More of them tell frequent tokens of larger
# corpora apart; counting takes four bytes for each in every task.
COUNTER_BITS = 23
_SLICES = 64

# Leading tokens that one task collates, and set elements in one group.
BUCKET_TOKENS = 1_000_000
GROUP_TOKENS = 1 << 17
# Set elements of the texts that one task compares with a group.
QUERY_TOKENS = 1 << 20

# Texts unpacked at once.
UNPACKED_TEXTS = 256


def _frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Log2 of each counter of hashed token frequencies, and the number of tokens."""
    width = (1 << COUNTER_BITS) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, "<u4")
        for batch in batches:
            for tokens in shingle_sets(batch["text"]):
                np.add.at(counts, _cell(tokens), 1)
        # Most counts fit in a byte, so the upper byte planes hardly take space.
        planes = counts.view(np.uint8).reshape(_SLICES, width, 4).transpose(0, 2, 1)
        packed = [zstandard.compress(part.tobytes()) for part in planes]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "counts": pa.array(packed)})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for part in table["counts"]:
            planes = np.frombuffer(zstandard.decompress(part.as_py()), np.uint8).reshape(4, width)
            total += np.ascontiguousarray(planes.T).view("<u4")[:, 0]
        levels = np.ceil(np.log2(total + 1)).astype(np.uint8)
        return pa.table({"slice": table["slice"][:1], "levels": pa.array([levels.tobytes()]),
                         "total": pa.array([int(total.sum())])})

    rows = (docs.select("text").mapInArrow(count, "slice int, counts binary")
            .groupBy("slice").applyInArrow(add, "slice int, levels binary, total bigint").toPandas().sort_values("slice"))
    if rows.empty:
        return np.zeros(1 << COUNTER_BITS, np.uint8), 0
    return np.frombuffer(b"".join(rows["levels"]), np.uint8), int(rows["total"].sum())


def _cell(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _set_key(tokens: np.ndarray) -> int:
    """A number that equal sets share; distinct sets of any corpus differ."""
    return int((mix(tokens + np.uint64(len(tokens)))).sum(dtype=np.uint64).astype(np.int64)) if len(tokens) else 0


def shingle_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key`` for every row of ``docs``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(tokens), _set_key(tokens)) for tokens in shingle_sets(batch["text"])]
            sizes, keys = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                                             ["doc_id", "n_shingles", "set_key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id bigint, n_shingles bigint, set_key bigint")


def _leading(size: int) -> int:
    """How many of the first tokens of a set the matrix looks at."""
    return min(size, size - -(-PERCENT * size // 100) + 1 + EXTRA * size // 100)


def _least_overlap(size: Column) -> Column:
    """How many leading tokens a set shares at least with any similar one, which has ``PERCENT`` of its size or more."""
    return F.floor(F.lit(EXTRA) * F.ceil(F.lit(PERCENT) * size / 100) / 100) + 1


def _shared_tokens(docs: DataFrame) -> DataFrame:
    """``token, set_key``: the leading tokens that occur in more than one distinct set."""
    levels, total = _frequencies(docs)
    buckets = max(1, -(-total // (3 * BUCKET_TOKENS)))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, keys = [], []
            for found in shingle_sets(batch["text"]):
                if len(found):
                    order = np.argsort(levels[_cell(found)], kind="stable")
                    tokens.append(found[order[:_leading(len(found))]])
                    keys.append(np.full(len(tokens[-1]), _set_key(found)))
            if tokens:
                token, key = np.concatenate(tokens).astype(np.int64), np.concatenate(keys)
                bucket = np.abs(token % buckets)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(ends))
                edges = pa.array([*ends[used], len(order)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.ListArray.from_arrays(edges, pa.array(token[order])),
                     pa.ListArray.from_arrays(edges, pa.array(key[order]))], ["bucket", "tokens", "keys"])

    def shared(table: pa.Table) -> pa.Table:
        token = table["tokens"].combine_chunks().flatten().to_numpy()
        key = table["keys"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((key, token))
        token, key = token[order], key[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        token, key = token[new], key[new]
        again = token[1:] == token[:-1]
        several = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        return pa.table({"token": token[several], "set_key": key[several]})

    return (docs.select("text").mapInArrow(leading, "bucket int, tokens array<bigint>, keys array<bigint>")
            .groupBy("bucket").applyInArrow(shared, "token bigint, set_key bigint"))


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = [(text or "").encode() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(map(len, texts), pa.int64()), pa.array(map(pack, texts), pa.binary())],
                                         ["id", "bytes", "packed"])


def _packed_sets(packed: pa.Array) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    for at in range(0, len(packed), UNPACKED_TEXTS):
        yield from shingle_sets(pa.array(map(unpack, packed.slice(at, UNPACKED_TEXTS).to_pylist()), pa.large_binary()))


def _compared_texts(docs: DataFrame, nearest: DataFrame) -> DataFrame:
    """``nearest`` (``id, leader, leads``) with each text, ``packed``; of rows that repeat an id the longest one.

    Compressed texts travel, not their sets, which take several times the space. They are
    compressed before the first join, so that both joins and the grouping share one shuffle.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
            .mapInArrow(_pack_texts, "id bigint, bytes bigint, packed binary")
            .join(nearest.select("id"), "id", "left_semi").groupBy("id").agg(F.max(F.struct("bytes", "packed")).getField("packed").alias("packed"))
            .join(nearest, "id"))


def _compare_with_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each text is similar to its leader's, and how many tokens it has."""
    for batch in batches:
        sizes, linked = [], []
        for own, leading in zip(_packed_sets(batch["packed"]), _packed_sets(batch["leader_packed"])):
            sizes.append(len(own))
            linked.append(bool(_similar(len(own), len(leading), len(np.intersect1d(own, leading, assume_unique=True)))))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["leader"], pa.array(sizes, pa.int64()), pa.array(linked, pa.bool_())],
                                         ["id", "leader", "tokens", "linked"])


def _similar(size_a, size_b, overlap):
    return 100 * overlap >= PERCENT * (size_a + size_b - overlap)


def _open_groups(table: pa.Table) -> pa.Table:
    """Links between the texts that query one group and its members.

    A text whose overlap with the group's token union is too small is left out
    at once. Of several links between the same two labels, one is returned.
    """
    member = table["member"].to_numpy()
    labels = table["label"].to_numpy()
    sets = [tokens for packed in table["packed"].chunks for tokens in _packed_sets(packed)]
    sizes = np.array([len(tokens) for tokens in sets])
    ends, flat = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(sets)
    inside = np.flatnonzero(member)
    owner = np.repeat(np.arange(len(member)), np.diff(ends))
    kept = member[owner]
    union, owner = flat[kept], owner[kept]
    order = np.argsort(union, kind="stable")
    union, owner = union[order], owner[order]
    links = set()
    for query in np.flatnonzero(~member):
        own = flat[ends[query]:ends[query + 1]]
        low, high = np.searchsorted(union, own), np.searchsorted(union, own, "right")
        hit = high > low
        if 100 * np.count_nonzero(hit) < PERCENT * sizes[query]:
            continue
        low, count = low[hit], (high - low)[hit]
        places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        overlap = np.bincount(owner[places], minlength=len(member))[inside]
        near = inside[_similar(sizes[query], sizes[inside], overlap)]
        links.update((int(labels[query]), int(label)) for label in np.unique(labels[near]) if label != labels[query])
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that a chain of links leads to; a
    document without links has its own. Null, empty and blank texts have no
    shingles and no links. Of rows that repeat an id, the longest text
    decides about links; null ids are left unlinked.
    """
    digests = written_table(shingle_digests(docs), "shingle-digests")
    texts = (digests.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size")))
    tokens = _shared_tokens(docs).join(texts, "set_key")
    shared = written_table(tokens.select("token", "id"), "shared-tokens")
    degree = written_table(shared.groupBy("id").agg(F.count("*").alias("degree"))
                           .join(texts.groupBy("id").agg(F.max("size").alias("size")), "id")
                           .where(F.col("degree") >= _least_overlap(F.col("size"))).select("id", "degree"), "degrees")

    # Each text's best connected neighbour, and whether the two are similar.
    ranked = shared.join(degree, "id").select("token", "id", F.struct("degree", "id").alias("text"))
    leaders = ranked.groupBy("token").agg(F.max("text").alias("leader"))
    nearest = written_table(ranked.select("token", "id").join(leaders, "token").groupBy("id").agg(F.max("leader").getField("id").alias("leader")),
                            "nearest-texts")
    leads = nearest.select(F.col("leader").alias("id"), F.lit(True).alias("leads")).distinct()
    nearest = written_table(nearest.join(leads, "id", "left"), "nearest-texts")
    texts_compared = written_table(_compared_texts(docs, nearest), "compared-texts")
    leading = texts_compared.where("leads").select(F.col("id").alias("leader"), F.col("packed").alias("leader_packed"))
    clusters = written_table(
        texts_compared.join(leading, "leader").select("id", "leader", "packed", "leader_packed")
        .mapInArrow(_compare_with_leaders, "id bigint, leader bigint, tokens bigint, linked boolean"), "clusters")

    # Groups: a neighbour's matching texts, and its others, each in parts of bounded size.
    parts = clusters.groupBy("leader", "linked").agg(F.ceil(F.sum("tokens") / GROUP_TOKENS).alias("parts"))
    group = F.xxhash64("leader", "linked", F.pmod(F.xxhash64("id"), F.col("parts")))
    placed = written_table(clusters.join(parts, ["leader", "linked"]).select(
        "id", F.col("tokens").alias("size"), group.alias("group"), F.when(F.col("linked"), F.col("leader")).otherwise(F.col("id")).alias("label"),
        F.when(F.col("linked"), F.col("leader")).alias("family")), "groups")

    # A text with the label of a whole group is known to belong to it.
    entries = shared.join(placed.select("id", "group", "label"), "id")
    matrix = shared.join(placed.select("id", F.col("group").alias("other"), "family"), "id").select("token", "other", "family").distinct()
    visits = written_table(entries.join(matrix, "token").where((F.col("group") <= F.col("other")) & ~F.col("label").eqNullSafe(F.col("family")))
                           .groupBy("id", "other").agg(F.count_distinct("token").alias("overlap"))
                           .join(placed.select("id", "label", "size"), "id")
                           .where(F.col("overlap") >= _least_overlap(F.col("size"))), "group-visits")

    split = visits.groupBy("other").agg(F.ceil(F.sum("size") / QUERY_TOKENS).alias("splits"))
    queries = visits.join(split, "other").select(
        "id", "label", "other", F.pmod(F.xxhash64("id"), F.col("splits")).alias("part"), F.lit(False).alias("member"))
    members = placed.join(split, F.col("group") == F.col("other")).select(
        "id", "label", "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)).alias("part"),
        F.lit(True).alias("member"))
    opened = (queries.unionByName(members).join(texts_compared.select("id", "packed"), "id")
              .groupBy("other", "part").applyInArrow(_open_groups, "a bigint, b bigint"))

    links = clusters.where("linked and id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).union(opened)
    found = components(links)
    same = digests.alias("d").join(texts.alias("t"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("t.id")).alias("id"))
    return same.join(found, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
