"""Nearest vectors by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest first (Amato and
Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files", 2008).  Each pivot has
an inverted file that lists at what place every vector sees it.  A query reads the files of its own
nearest pivots, which adds up to the footrule distance between its order and every vector's.  How far
that is below the distance of unrelated orders tells the angle between them; times the vector's length it
ranks the vectors by inner product, and only the first of them are compared exactly.

The pivots are the directions of a random orthonormal basis and their opposites: they spread evenly and
leave no direction out.  They depend on nothing but the number of dimensions.

Every vector is indexed.  Vectors and queries are dealt into blocks of bounded size and every pair of
blocks is one small task, so a stated query set meets all vectors without a row for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.corpus import table

NEAREST = 20
#: A query is a row whose id this divides.
QUERY_EVERY = 20
#: Share of a block that is compared exactly, the first by footrule distance and length.
RERANKED = 0.1
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def pivots(dims: int) -> np.ndarray:
    """Pivots as rows: opposite pairs of orthonormal directions."""
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(dims, dims)))[0]
    return np.concatenate([basis, -basis])


def places(vectors: np.ndarray, seen: np.ndarray, posted: int) -> np.ndarray:
    """At what place each vector sees each pivot, from 0; ``posted`` for all but its ``posted`` nearest ones."""
    order = np.argsort(-(vectors @ seen.T), axis=1, kind="stable")
    out = np.full(order.shape, posted, dtype=np.int16)
    np.put_along_axis(out, order[:, :posted], np.arange(posted, dtype=np.int16), axis=1)
    return out


class PermutationIndex:
    """The inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nearest: int):
        # Copies of a vector tie, and ties go to smaller ids: only the first copies can be returned.
        kind = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((ids, kind))
        repeated = np.append(False, (np.diff(kind[order]) == 0) & (np.diff(ids[order]) == 0))
        order = order[~repeated]
        copy = np.arange(len(order)) - np.searchsorted(kind[order], kind[order])
        kept = np.sort(order[copy <= nearest])
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.pivots = pivots(vectors.shape[1])
        self.posted = len(self.pivots) // 2
        self.files = np.ascontiguousarray(places(self.vectors, self.pivots, self.posted).T)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        # The larger of two places, summed over the query's pivots, grows as the footrule distance does.  This
        # is its mean over all orders: half of the pivots are posted, the rest are one place further.
        own = np.arange(self.posted)
        self.unrelated = (np.maximum(own[:, None], own).sum() + self.posted ** 3) / len(self.pivots)
        self.reranked = max(5 * nearest, int(RERANKED * len(self.ids)))

    def search(self, query_id: int, query: np.ndarray, seen: np.ndarray, nearest: int):
        """Ids and inner products of the nearest vectors found, the query's own id left out."""
        near = np.flatnonzero(seen < self.posted)
        footrule = np.maximum(self.files[near], seen[near, None]).sum(axis=0, dtype=np.int16 if self.posted <= 181 else np.int32)
        order = self.lengths * (footrule - self.unrelated)
        tried = np.argpartition(order, self.reranked)[:self.reranked] if self.reranked < len(order) else np.arange(len(order))
        tried = tried[self.ids[tried] != query_id]
        scores = self.vectors[tried] @ query
        best = np.lexsort((self.ids[tried], -scores))[:nearest]
        return self.ids[tried[best]], scores[best]


def _search_blocks(nearest: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        found: list[tuple] = []
        if vectors.num_rows and queries.num_rows:
            (ids, points), (query_ids, wanted) = (
                (t["vec_id"].to_numpy(), np.array(t["vector"].combine_chunks().flatten()).reshape(t.num_rows, -1))
                for t in (vectors, queries))
            index = PermutationIndex(ids, points, nearest)
            seen = places(wanted, index.pivots, index.posted)
            for query_id, query, order in zip(query_ids.tolist(), wanted, seen):
                near, scores = index.search(query_id, query, order, nearest)
                found.append((np.full(len(near), query_id), near, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=names)
    return search


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components that is not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(rows: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` vectors by inner product of every query row.

    ``rows`` has ``vec_id`` and ``embedding``.  A query's own id is no candidate; vectors of another
    length, and vectors that are missing, zero or not finite, take no part, nor do rows without an
    id.  Ties go to the smaller id, and a repeated row counts once.  An empty table gives an empty
    result.
    """
    vectors = (rows.filter(F.col("vec_id").isNotNull())
               .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                       is_query.alias("is_query"))
               .filter(usable(F.col("vector"))))
    total, asked = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks, n_queries = -(-total // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.monotonically_increasing_id() % blocks).withColumn("dims", F.size("vector"))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))
                .select("dims", "block", "part", "vec_id", "vector"))

    keys = ["dims", "block", "part"]
    posted = dealt(vectors, "block", n_blocks, "part", n_queries)
    wanted = dealt(vectors.filter("is_query"), "part", n_queries, "block", n_blocks)
    found = (posted.groupBy(*keys).cogroup(wanted.groupBy(*keys))
             .applyInArrow(_search_blocks(nearest), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
