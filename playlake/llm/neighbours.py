"""Approximate nearest neighbours by inner product, with one graph for each shard.

Equal vectors are indexed once, with as many of their smallest ids as a result can hold.
The rest is dealt into shards of bounded size.  Every query is sent to each shard, where it
follows the shard's index, and the shards' results are merged.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm import graph_index
from playlake.llm.batches import PART_BYTES, each_part

#: Size of a shard's vectors in single precision; its index takes about three times as much.
SHARD_BYTES = 8 << 20
#: Queries that one copy of an index answers; more are spread over several tasks.
QUERIES_PER_COPY = 5000
#: Vectors that a search keeps in view in each shard.
BEAM = 256


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """``embedding`` and its ``ids`` smallest ids as ``vec_ids``."""
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.distinct().withColumn("rank", rank).where(F.col("rank") <= ids)
    return few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))


def build_shards(vectors: DataFrame) -> DataFrame:
    """``shard, index``: the graph of each shard, with its vectors and their ids."""

    def build(rows: pa.Table) -> pa.Table:
        table = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        graph = graph_index.build(table)
        ids = rows["vec_ids"].take(pa.array(graph.order)).to_pylist()
        data = pickle.dumps((ids, table[graph.order], graph.layers))
        return pa.table({"shard": rows["shard"][:1], "index": pa.array([data], pa.binary())})

    return vectors.groupBy("shard").applyInArrow(build, "shard long, index binary")


class Shard:
    """An index opened for searches."""

    def __init__(self, data: bytes):
        self.ids, self.table, self.layers = pickle.loads(data)
        self.points = graph_index.on_sphere(self.table)

    def best(self, own: int, vector: np.ndarray, near: np.ndarray, results: int) -> list[tuple]:
        """The best (query, id, score) for one query among the vectors found near it."""
        near = near[near != graph_index.NOBODY]
        scores = (self.table[near] * vector).sum(axis=1)
        # One more than asked for, since the query itself may be among them, and all ties.
        least = np.sort(scores)[-min(len(scores), results + 1)]
        some = sorted(
            (-float(scores[k]), vec_id)
            for k in np.flatnonzero(scores >= least)
            for vec_id in self.ids[near[k]]
            if vec_id != own
        )
        return [(own, vec_id, -score) for score, vec_id in some[:results]]

    def answer(self, own: list[int], vectors: np.ndarray, results: int) -> Iterator[tuple]:
        width = max(BEAM, 2 * results)
        for start in range(0, len(own), graph_index.TOGETHER):
            block = slice(start, start + graph_index.TOGETHER)
            found = graph_index.search(self.points, self.layers, vectors[block], width)
            for query, vector, near in zip(own[block], vectors[block], found, strict=True):
                yield from self.best(query, vector, near, results)


def search_shards(batches: Iterator[pa.RecordBatch], results: int) -> Iterator[pa.RecordBatch]:
    """Answer queries from the index that comes before them; rows are sorted by ``place``."""
    place, shard = None, None
    for part in each_part(batches, PART_BYTES):
        places = part["place"].to_numpy()
        is_index = part["index"].is_valid().to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((places[1:] != places[:-1]) | is_index[:-1]) + 1
        for start, end in itertools.pairwise([0, *changes.tolist(), len(places)]):
            if is_index[start]:
                place, shard = places[start], Shard(part["index"][start].as_py())
            elif places[start] == place:
                rows = part.slice(start, end - start)
                vectors = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
                found = list(shard.answer(rows["vec_id"].to_pylist(), vectors, results))
                columns = [pa.array(values) for values in zip(*found, strict=True)]
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, results: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``.  Nearness is the inner product, in double
    precision; equal scores go to the smaller id, and a query's own id is left out.  Vectors
    that are null, zero, or hold null or non-finite components take no part, and a query
    meets only vectors of its own length.  Rows that are wholly equal count once; rows without
    an id take no part; an empty table gives no rows.  Other columns are not read.
    """
    def clean(table: DataFrame) -> DataFrame:
        rows = table.select("vec_id", F.col("embedding").cast("array<double>"))
        return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))

    distinct = distinct_vectors(clean(vectors), results + 1).checkpoint()
    asked = clean(queries).distinct()
    numbers = distinct.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    shards = math.ceil(4 * numbers / SHARD_BYTES) or 1
    copies = math.ceil(asked.count() / QUERIES_PER_COPY) or 1

    # Vectors of another length are in other shards.
    first = F.size("embedding").cast("long") * shards
    shard = first + F.pmod(F.xxhash64("embedding"), F.lit(shards))
    indexes = build_shards(distinct.withColumn("shard", shard)).checkpoint()
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    sent = indexes.select("shard", copy.alias("copy"), "index")
    every = F.explode(F.sequence(first, first + shards - 1))
    own_copy = F.pmod(F.xxhash64("vec_id"), F.lit(copies))
    met = sent.unionByName(
        asked.select(every.alias("shard"), own_copy.alias("copy"), "vec_id", "embedding"),
        allowMissingColumns=True,
    ).select((F.col("shard") * copies + F.col("copy")).alias("place"), "index", "vec_id", "embedding")
    found = (
        met.repartition(shards * copies, "place")
        .sortWithinPartitions("place", F.col("index").isNull())
        .mapInArrow(
            lambda batches: search_shards(batches, results), "query_id long, vec_id long, score double"
        )
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return ranked.select("query_id", "rank", "vec_id", "score")
