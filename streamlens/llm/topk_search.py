"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and lies in an annulus, a range of
distances from it. For a query q at distance p from a pivot, the triangle
inequality bounds the distance to any vector of the annulus [low, high] from
below by max(p - high, low - p, 0), and since q.v = (|q|^2 + |v|^2 - |q - v|^2) / 2,
this bounds every score in the annulus from above. A query first searches its
own neighbourhood, then visits only annuli whose bound reaches its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.vector_arrays import matrix, products
from streamlens.session import written_table

PIVOTS, RINGS = 32, 16

# Pivots and ring widths come from this many vectors; every vector is indexed.
SAMPLE_ROWS = 4096

# Vectors and queries that meet in one task at most.
SEGMENT_ROWS, QUERY_ROWS = 16_384, 16_384

FLOORS = pa.schema([("query_id", pa.int64()), ("kth", pa.float64())])
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query the ids and scores of its k best rows of other ids, ties to the smaller id."""
    for row, query in zip(scores, own):
        enough = k + np.count_nonzero(ids == query)
        if len(row) > enough:
            floor = np.partition(row, len(row) - enough)[len(row) - enough]
            near = np.flatnonzero(row >= floor)
        else:
            near = np.arange(len(row))
        near = near[ids[near] != query]
        near = near[np.lexsort((ids[near], -row[near]))[:k]]
        yield ids[near], row[near]


def _pivots(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots far from each other, and ring borders, from a bounded sample."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    sample = matrix(rows, width)
    chosen, apart = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)) and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen], np.quantile(apart, np.linspace(0, 1, RINGS + 1)[1:-1])


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles); ``queries`` is a condition
    on its rows. Ranks start at 1; ties go to the smaller id. Null vectors and null ids
    take no part; shorter vectors count as filled up with zeros. Rows that
    repeat an id are candidates of their own, but never of a query with that id,
    and of repeated queries the one with the smallest vector asks. An empty table gives no rows.
    """
    vectors = written_table(vectors.where("vector is not null and vec_id is not null")
                            .select(F.col("vec_id").cast("long"), "vector", queries.alias("is_query")), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    result = "query_id bigint, rank int, vec_id bigint, score bigint"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    pivots, borders = _pivots(vectors, width)

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], width)
            apart = np.stack([np.linalg.norm(rows - pivot, axis=1) for pivot in pivots], axis=1)
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(rows)), nearest]
            yield (batch.append_column("annulus", pa.array(nearest * RINGS + np.searchsorted(borders, distance), pa.int32()))
                   .append_column("distance", pa.array(distance)).append_column("norm", pa.array((rows ** 2).sum(axis=1))))

    index = written_table(vectors.mapInArrow(
        annuli, "vec_id bigint, vector array<double>, is_query boolean, annulus int, distance double, norm double"),
        "pivot-index")
    # At most PIVOTS * RINGS rows, however many vectors there are.
    rings = index.groupBy("annulus").agg(F.min("distance").alias("low"), F.max("distance").alias("high"),
                                         F.max("norm").alias("norm"), F.count("*").alias("rows")).toPandas()
    segments = {a: -(-n // SEGMENT_ROWS) for a, n in zip(rings["annulus"], rings["rows"])}
    seekers = (index.where("is_query").groupBy("vec_id").agg(F.min(F.struct("vector", "annulus")).alias("q"))
               .select("vec_id", "q.*"))
    parts = max(1, -(-seekers.count() // QUERY_ROWS))
    counts = F.create_map(*[F.lit(int(x)) for pair in segments.items() for x in pair])
    segment = F.pmod(F.xxhash64("vec_id"), F.element_at(counts, F.col("annulus"))).cast("int").alias("segment")
    targets = index.select("vec_id", "vector", "annulus", segment, F.lit(False).alias("seeking"))

    def search(table: pa.Table, floors: bool) -> pa.Table:
        """Score the queries of one group against its candidates, in blocks."""
        out = []
        seeking = table["seeking"].to_numpy()
        indexed, asking = table.filter(pa.array(~seeking)), table.filter(pa.array(seeking))
        ids, rows = indexed["vec_id"].to_numpy(), matrix(indexed["vector"], width)
        for at in range(0, asking.num_rows if len(ids) else 0, 512):
            block = asking.slice(at, 512)
            own = block["vec_id"].to_numpy()
            found = list(_best(products(matrix(block["vector"], width), rows), ids, own, k))
            if floors:
                kth = [float(score[-1]) if len(score) == k else None for _, score in found]
                out.append(pa.table({"query_id": own, "kth": pa.array(kth, pa.float64())}))
            else:
                out.append(pa.table({"query_id": np.repeat(own, [len(i) for i, _ in found]),
                                     "vec_id": np.concatenate([i for i, _ in found]).astype(np.int64),
                                     "score": np.concatenate([s for _, s in found]).astype(np.int64)}))
        return pa.concat_tables(out) if out else (FLOORS if floors else FOUND).empty_table()

    # First the segment of the annulus a query lies in: its k-th score there is a floor.
    near = seekers.select("vec_id", "vector", "annulus", segment, F.lit(True).alias("seeking"))
    floors = (targets.unionByName(near).groupBy("annulus", "segment").applyInArrow(lambda table: search(table, True), "query_id bigint, kth double")
              .groupBy("query_id").agg(F.max("kth").alias("kth")))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The annuli whose bound reaches the floor of each query."""
        low, high, norm = (rings[c].to_numpy() for c in ("low", "high", "norm"))
        owner = rings["annulus"].to_numpy() // RINGS
        for batch in batches:
            rows = matrix(batch["vector"], width)
            apart = np.stack([np.linalg.norm(rows - pivot, axis=1) for pivot in pivots], axis=1)[:, owner]
            gap = np.maximum(np.maximum(apart - high, low - apart), 0)
            bound = ((rows ** 2).sum(axis=1)[:, None] + norm - gap ** 2) / 2
            kth = np.nan_to_num(batch["kth"].to_numpy(zero_copy_only=False).astype(float), nan=-np.inf)
            # A relative slack keeps rounding in the distances from hiding a tie.
            opened = bound + 1e-6 * (1 + np.abs(bound)) >= kth[:, None]
            query, ring = np.nonzero(opened)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(query)), batch["vector"].take(pa.array(query)),
                 pa.array(rings["annulus"].to_numpy()[ring], pa.int32())], ["vec_id", "vector", "annulus"])

    asked = (seekers.join(floors, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "vector", "kth")
             .mapInArrow(visits, "vec_id bigint, vector array<double>, annulus int"))
    asked = asked.select("vec_id", "vector", "annulus",
                         F.explode(F.sequence(F.lit(0), F.element_at(counts, F.col("annulus")) - 1)).alias("segment"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(True).alias("seeking"))
    targets = targets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = (targets.unionByName(asked).groupBy("annulus", "segment", "part")
             .applyInArrow(lambda table: search(table, False), "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
