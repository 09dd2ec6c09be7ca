"""Approximate nearest neighbours by a permutation index with pivot inverted files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.llm.stored import stored

#: Pivots of the index, and how many nearest ones represent a vector.
PIVOTS = 512
PREFIX = 64
#: Share of a shard's vectors that are ranked by their exact inner product.
RERANKED = 0.15
#: Vectors per shard and queries per block: what a task holds at once.
SHARD_ROWS = 16_384
QUERY_ROWS = 1_024


def _flat(vectors: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(vectors.flatten()).astype(kind).reshape(len(vectors), -1)


def _order_pivots(vectors: DataFrame, pivots: np.ndarray, longest: float | None) -> DataFrame:
    """Add ``order``: the numbers of the ``PREFIX`` nearest pivots, nearest first.

    Pivots and vectors lie on a sphere of radius ``longest``: a further
    dimension makes up for shorter vectors.  On it, a larger inner product
    with a query means a smaller distance.  Queries (``longest`` is None) only
    have a direction, so theirs is 0 in the further dimension.
    """
    prefix = min(PREFIX, len(pivots))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _flat(batch.column("vector"), np.float32)
                near = x @ pivots[:, :-1].T
                if longest is not None:
                    rest = np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0)).astype(np.float32)
                    near += rest[:, None] * pivots[:, -1]
                best = np.argpartition(-near, prefix - 1, 1)[:, :prefix]
                best = np.take_along_axis(
                    best, np.argsort(-np.take_along_axis(near, best, 1), 1, kind="stable"), 1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1) * prefix, pa.int32()), pa.array(best.ravel().astype(np.int16)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "order"])

    return vectors.mapInArrow(order, StructType([*vectors.schema.fields,
                                                 *StructType.fromDDL("order array<short>").fields]))


class _Shard:
    """Inverted files over the distinct vectors of a shard: for each pivot, who lists it and where."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int, longest: float):
        by_id = np.argsort(ids, kind="stable")
        ids, vectors, order = ids[by_id], np.ascontiguousarray(vectors[by_id]), order[by_id]
        rows = vectors.view([("", vectors.dtype)] * vectors.shape[1]).ravel()
        first, same = np.unique(rows, return_index=True, return_inverse=True)[1:]
        grouped = np.argsort(same, kind="stable")
        self.ids, self.copies = ids[grouped], np.concatenate([[0], np.cumsum(np.bincount(same))])
        self.vectors, self.k, self.prefix = vectors[first], k, order.shape[1]
        order = order[first]
        self.beyond = np.flatnonzero((self.vectors**2).sum(1) > longest**2 * (1 + 1e-6))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.who, self.weight = by_pivot // self.prefix, (self.prefix - by_pivot % self.prefix).astype(np.int32)
        self.posts = np.searchsorted(order.ravel()[by_pivot], np.arange(order.max() + 2))

    def search(self, own: int, query: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids and inner products of the ``k`` best vectors but the query's own."""
        # A small footrule distance is a large sum, over shared pivots, of the smaller remaining rank.
        nearness = np.zeros(len(self.vectors), np.int32)
        for rank, pivot in enumerate(order.tolist()):
            if pivot + 1 < len(self.posts):
                post = slice(self.posts[pivot], self.posts[pivot + 1])
                nearness[self.who[post]] += np.minimum(self.weight[post], self.prefix - rank)
        wanted = max(int(RERANKED * len(nearness)), 10 * (self.k + 1))
        if wanted < len(nearness):
            least = np.partition(nearness, len(nearness) - wanted)[len(nearness) - wanted]
            found = np.union1d(np.flatnonzero(nearness >= least), self.beyond)
        else:
            found = np.arange(len(nearness))
        score = self.vectors[found] @ query
        if len(found) > self.k + 1:
            least = np.partition(score, len(score) - self.k - 1)[len(score) - self.k - 1]
            found, score = found[score >= least], score[score >= least]
        # Of equal vectors, only the smallest ids can be among the k best.
        ids = [self.ids[a:min(b, a + self.k + 1)] for a, b in
               zip(self.copies[found].tolist(), self.copies[found + 1].tolist())]
        score, ids = np.repeat(score, [len(i) for i in ids]), np.concatenate(ids)
        score, ids = score[ids != own], ids[ids != own]
        best = np.lexsort((ids, -score))[:self.k]
        return ids[best], score[best]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For the rows of ``vectors`` where ``is_query``, the ``k`` others of largest inner product.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores rank by the smaller id.  With
    fewer other vectors, all are returned.

    A vector is represented by the order of its nearest pivots, and posted in
    the inverted files of those pivots.  A search reads the files of the
    query's pivots, ranks the vectors found by footrule distance between the
    two orders, and computes exact products for the best of them.  The index is
    cut into shards by a hash of the id, queries into blocks; each pair of
    shard and block is one task's work.  Pivots are a bounded sample; all
    vectors are indexed.  Vectors longer than 98 of 100 are always candidates.

    Vectors that are null, all zero or hold null or non-finite components take
    no part, nor do those with another number of components than most, or
    rows without an id.  Of rows that repeat an id, each takes part.  Other
    columns are not read.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    result = "query_id long, rank int, vec_id long, score double"
    size = F.size("vector")
    common = (rows.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)), 0.98, 1000).alias("long"))
        .orderBy(F.desc("n"), "size").first())
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows, longest = rows.where(size == common["size"]), common["long"] * (1 + 1e-6)

    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(4 * PIVOTS).toArrow().column(0)
    pivots = np.unique(_flat(sample.combine_chunks(), np.float32), axis=0)
    pivots = np.random.default_rng(5).permutation(pivots)[:PIVOTS]
    rest = np.sqrt(np.maximum(longest**2 - (pivots * pivots).sum(1), 0))[:, None]
    pivots = np.hstack([pivots, rest]).astype(np.float32)
    ordered = stored(_order_pivots(rows.select("id", "vector"), pivots, longest), "pivot_orders")

    shards = -(-common["n"] // SHARD_ROWS)
    asking = stored(_order_pivots(rows.where("asks").select("id", "vector"), pivots, None), "query_orders")
    blocks = max(1, -(-asking.count() // QUERY_ROWS))
    index = (ordered.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asking = (asking.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = "query_id long, found array<struct<worse: double, id: long>>"
    kind = pa.struct([("worse", pa.float64()), ("id", pa.int64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.combine_chunks()
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], pa.list_(kind))})
        column = lambda table, name, to: _flat(table.column(name).combine_chunks(), to)
        shard = _Shard(np.asarray(left.column("id")), column(left, "vector", np.float64),
                       column(left, "order", np.int64), k, longest)
        asked = np.asarray(right.column("id"))
        best = [shard.search(*query) for query in zip(
            asked.tolist(), column(right, "vector", np.float64), column(right, "order", np.int64))]
        at = np.concatenate([[0], np.cumsum([len(ids) for ids, _ in best])])
        pairs = pa.StructArray.from_arrays([pa.array(-np.concatenate([s for _, s in best])),
                                            pa.array(np.concatenate([i for i, _ in best]))], fields=list(kind))
        return pa.table({"query_id": asked, "found": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs)})

    best = (index.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
            .applyInArrow(search, StructType.fromDDL(found))
            .select("query_id", F.explode("found").alias("f")).select("query_id", "f.worse", "f.id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("worse", "id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), (-F.col("worse")).alias("score")))
