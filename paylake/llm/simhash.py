"""Near-duplicate documents by SimHash, with the pigeonring filter.

A document's fingerprint has 64 bits: each word shingle is hashed, and a bit is set when more than
half of the hashes set it.  Documents link when their fingerprints differ in few bits.

Comparing every two fingerprints is out of the question, so candidates come from the pigeonring
principle (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
The 64 bits lie as eight bytes on a ring.  If two fingerprints differ in at most ``n`` bits, some
byte starts a chain in which the first ``l`` bytes differ in at most ``l * n / 8`` bits, for every
``l``.  The chain's first bytes must therefore agree exactly; they are the join key, and the later
budgets reject most candidates before their whole distance counts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import map_batches, table, text_rows
from paylake.operators.graph import connected_components
from paylake.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 8
#: Shingle hashes whose bits are counted at once: bounds the memory that one very long text takes.
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 for a text without words.

    A-Z count as a-z and words are separated by ASCII white space.  A text of fewer words than a
    shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    stops = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    size = min(words, len(tokens))
    spans = zip(starts[:len(tokens) - size + 1].tolist(), stops[size - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), dtype=">u8",
                         count=len(tokens) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and the fingerprint of every row as a signed ``bigint`` with the same bits."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))

    def make():
        def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
            prints = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                              names=["doc_id", "print"])
        return handle
    return map_batches(rows, make, "doc_id bigint, print bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _segment_mask(first: int, count: int = 1) -> int:
    """Bits of ``count`` ring segments from ``first`` on."""
    width = 64 // SEGMENTS
    return sum(((1 << width) - 1) << width * ((first + k) % SEGMENTS) for k in range(count))


def ring_keys(max_bits: int) -> list[tuple[int, int]]:
    """(chain start, exact mask) pairs such that any two fingerprints within ``max_bits`` agree on
    the mask of a chain start from which all budgets hold.

    A chain's leading segments have budget 0 and must agree.  Of the segments that may differ in
    one bit together, all but one must agree as well.
    """
    budgets = [(length * max_bits) // SEGMENTS for length in range(1, SEGMENTS + 1)]
    exact, loose = budgets.count(0), budgets.count(1)
    if not exact:
        raise ValueError(f"at most {SEGMENTS - 1} bits can be looked up by {SEGMENTS} segments")
    keys = []
    for start in range(SEGMENTS):
        head = _segment_mask(start, exact)
        for agree in combinations(range(exact, exact + loose), max(loose - 1, 0)):
            keys.append((start, head | sum(_segment_mask(start + k) for k in agree)))
    return keys


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``u < v`` of distinct fingerprints (column ``print``) within ``max_bits`` bits."""
    keys = F.array(*[F.struct(F.lit(n).alias("key"), F.lit(start).alias("start"),
                              F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("part"))
                     for n, (start, mask) in enumerate(ring_keys(max_bits))])
    posted = prints.select("print", F.inline(keys))
    a = posted.select("key", "part", "start", F.col("print").alias("u"))
    b = posted.select("key", "part", F.col("print").alias("v"))
    differ = F.col("u").bitwiseXOR(F.col("v"))
    within = F.lit(False)
    for start in range(SEGMENTS):
        chain = F.col("start") == start
        for length in range(1, SEGMENTS + 1):
            mask = _signed(_segment_mask(start, length))
            chain = chain & (F.bit_count(differ.bitwiseAND(F.lit(mask))) <= length * max_bits // SEGMENTS)
        within = within | chain
    return (a.join(b, ["key", "part"]).filter((F.col("u") < F.col("v")) & within)
            .select("u", "v").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the smallest id reachable over
    links of at most ``max_bits`` differing bits.  Equal fingerprints are one node of the graph, so
    a group of copies of any size adds one node and no pairs.  Missing and empty texts have
    fingerprint 0 and link like any other; repeated rows each get a row; a missing id stays missing
    and takes its group's smallest id; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words, id_col).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(distinct.select("print"), max_bits).checkpoint())
    groups = (distinct.join(linked.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = groups.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(table(spark, tables_dir, "documents"))
