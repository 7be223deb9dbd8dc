"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors and must be exact, while matrices multiply fastest in
float32, which is exact only up to 2^24.  So the vectors are multiplied in a residue number system:
modulo several small primes, each product small enough for float32, from which the Chinese remainder
theorem gives back the signed score (Garner's mixed-radix form).  As many primes are taken as the
largest possible score needs.

Anchors and vectors meet in blocks.  A first pass finds each anchor's best positives.  Each of them
opens a window of scores, and a second pass selects the best negatives inside it.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.corpus import table
from paylake.session import checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many per cent of its positive, and at most as much.
LEAST_PERCENT = 80
ANCHOR_EVERY = 100
#: In the query, rows whose id this divides carry the next label, as mislabelled rows would.
RELABELLED_EVERY = 7
LABELS = 10
BLOCK_VECTORS = 8192
#: Anchors that meet a block of vectors in one task: every vector is copied once for each such group.
BLOCK_ANCHORS = 32768
#: Anchors whose scores are held at a time.
ANCHORS_AT_ONCE = 128
#: Integer vectors of a greater square length could have scores beyond 64 bits.
MAX_SQUARE = float(1 << 62)


# ------------------------------------------------------------------ exact products

def primes_for(dims: int, largest: int) -> list[int]:
    """Odd primes, the greatest first, whose residues multiply exactly in float32 over ``dims`` dimensions
    and whose product leaves room for scores from ``-largest`` to ``largest``."""
    at_most = 2 * isqrt((1 << 24) // max(dims, 1)) - 3
    found, product = [], 1
    for p in range(min(at_most, 4093) | 1, 2, -2):
        if product > 4 * largest + 4 and found:
            return found
        if all(p % q for q in range(3, isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
    if product > 4 * largest + 4:
        return found
    raise ValueError(f"no small primes suffice for vectors of {dims} dimensions")


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """Residues of the least absolute value (or the next one, close to half of ``p``)."""
    return x - p * np.rint(x / x.dtype.type(p))


class ResidueProduct:
    """Exact inner products of integer vectors with the rows of ``right``."""

    def __init__(self, right: np.ndarray, largest: int):
        self.primes = primes_for(right.shape[1], largest)
        self.right = [self._residues(right, p) for p in self.primes]

    @staticmethod
    def _residues(vectors: np.ndarray, p: int) -> np.ndarray:
        half = p // 2
        return ((vectors + half) % p - half).astype(np.float32)

    def of(self, left: np.ndarray) -> np.ndarray:
        digits, weight = [], 1
        total = np.zeros((len(left), len(self.right[0])), dtype=np.int64)
        for at, (p, right) in enumerate(zip(self.primes, self.right)):
            digit = centred(self._residues(left, p) @ right.T, p)
            known = 1
            for q, earlier in zip(self.primes[:at], digits):  # take away what the earlier digits stand for
                digit = centred(digit - centred(earlier * np.float32(_small(known, p)), p), p)
                known = known * q % p
            if at:
                digit = centred(digit * np.float32(_small(pow(known, -1, p), p)), p)
            digits.append(digit)
            total += digit.astype(np.int64) * np.int64(_small(weight, 1 << 64))
            weight *= p
        return total


def _small(x: int, p: int) -> int:
    return (x + p // 2) % p - p // 2


# ------------------------------------------------------------------ selection

def first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the highest first; of equal ones the first places."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:count - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(vectors.combine_chunks().flatten()).reshape(len(vectors), -1).astype(np.int64)


def _scored(anchors: pa.Table, vectors: pa.Table):
    """For a few anchors at a time: their places and their scores with all vectors, which are in order of id."""
    left, right = _matrix(anchors["vector"]), _matrix(vectors["vector"])
    lengths = [isqrt(int((m.astype(float) ** 2).sum(axis=1).max())) + 1 for m in (left, right)]
    product = ResidueProduct(right, lengths[0] * lengths[1])
    for start in range(0, len(left), ANCHORS_AT_ONCE):
        stop = min(start + ANCHORS_AT_ONCE, len(left))
        yield range(start, stop), product.of(left[start:stop])


def _result(found: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*found)) or [[]] * len(names)
    return pa.table([pa.array(np.concatenate(c) if len(c) else [], pa.int64()) for c in columns], names=names)


def _find_positives(count: int):
    def find(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and anchors.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            for places, scores in _scored(anchors, vectors):
                for place, row in zip(places, scores):
                    own = np.flatnonzero((labels == anchor_labels[place]) & (ids != anchor_ids[place]))
                    best = own[first(row[own], count)]
                    found.append((np.full(len(best), anchor_ids[place]), ids[best], row[best]))
        return _result(found, ["anchor_id", "positive_id", "positive_score"])
    return find


def _find_negatives(count: int, percent: int):
    def find(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and anchors.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            windows = anchors["highest"].to_pylist()
            for places, scores in _scored(anchors, vectors):
                for place, row in zip(places, scores):
                    least = min(-(-percent * score // 100) for score in windows[place])
                    other = np.flatnonzero((row >= least) & (row <= max(windows[place])) & (labels != anchor_labels[place]))
                    for highest in windows[place]:
                        inside = other[(row[other] <= highest) & (row[other] >= -(-percent * highest // 100))]
                        best = inside[first(row[inside], count)]
                        found.append((np.full(len(best), anchor_ids[place]), np.full(len(best), highest), ids[best], row[best]))
        return _result(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])
    return find


def _integer_vectors(rows: DataFrame, label: Column, is_anchor: Column, scale: int) -> DataFrame:
    """``vec_id, label, vector, is_anchor`` of the rows that take part, one row for each id."""
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), label.cast("bigint").alias("label"), "embedding",
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .select("vec_id", "label", "is_anchor", vector.alias("vector")).filter(square < MAX_SQUARE)
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
            .select("vec_id", "row.label", F.col("row.vector").cast("array<int>").alias("vector"), "row.is_anchor"))


def hard_negatives(rows: DataFrame, label: Column, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, percent: int = LEAST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id`` and ``embedding``.  Components are multiplied by ``scale`` and rounded down.
    An anchor's positives are the ``positives`` other rows of its label that score highest; for each,
    the ``negatives`` highest-scoring rows of other labels are returned whose score is at least
    ``percent`` per cent of the positive's and not above it.  Ties go to the smaller id.

    Rows without an id, a label or a vector, and those with a component that is missing or not finite,
    take no part, nor do vectors so long that a score may not fit 64 bits.  Vectors of different
    dimensions never meet.  Of rows that share an id, repeated ones included, one takes part.  An empty
    table, or one without anchors, gives an empty result.
    """
    checkpoint_dir(rows.sparkSession)
    vectors = _integer_vectors(rows, label, is_anchor, scale).withColumn("dims", F.size("vector")).checkpoint()
    total, asked = vectors.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, parts = -(-total // BLOCK_VECTORS) or 1, -(-asked // BLOCK_ANCHORS) or 1

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["dims", "block", "part"]
    dealt = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).withColumn("part", everywhere(parts))
             .select(*keys, "vec_id", "label", "vector"))

    def meet(anchors: DataFrame, find, schema: str) -> DataFrame:
        groups = (anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
                  .withColumn("block", everywhere(blocks)))
        groups = groups.toDF(*groups.columns)  # columns of their own: both sides come from the same table
        return dealt.groupBy(*keys).cogroup(groups.groupBy(*keys)).applyInArrow(find, schema)

    def best(found: DataFrame, count: int, by: list[str], score: str, row_id: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), row_id)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    anchors = vectors.filter("is_anchor").select("dims", "vec_id", "label", "vector")
    near = meet(anchors, _find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = best(near, positives, ["anchor_id"], "positive_score", "positive_id").drop("rank").checkpoint()
    # Positives of equal scores share their window, and with it their negatives.
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("positive_score")).alias("highest"))
    far = meet(anchors.join(windows, "vec_id"), _find_negatives(negatives, percent),
               "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    far = best(far, negatives, ["anchor_id", "positive_score"], "negative_score", "negative_id")
    return (near.join(far, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of the rows mislabelled."""
    label = F.when(F.col("vec_id") % RELABELLED_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    return hard_negatives(table(spark, tables_dir, "embeddings"), label, F.col("vec_id") % ANCHOR_EVERY == 0)
