"""Find benchmark passages in documents by winnowing.

Fingerprints are the smallest word-gram hash of every sliding window (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).  A window of ``WINDOW``
words holds ``WINDOW - GRAM + 1`` grams, so two texts that share ``WINDOW`` consecutive words share a
fingerprint: joining fingerprints misses no shared span.  What the join finds is then extended to the
exact spans by comparing the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import table
from paylake.session import checkpoint_dir

WINDOW = 10
GRAM = 6
#: ASCII characters that separate words: all but digits and a-z, once A-Z are lower-cased.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark tables of up to this many rows (about 16 bytes a fingerprint, 100 a window) are sent to
#: every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Words of a text; none for a missing text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, not again for every element that reads it."""
    return F.transform(F.array(value), use)[0]


def _grams(tokens: Column, size: int, result) -> Column:
    """``result(slice)`` for every run of ``size`` consecutive words; null for fewer words."""
    def runs(all_tokens: Column) -> Column:
        last = F.size(all_tokens) - size + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), last),
                                            lambda i: result(F.slice(all_tokens, i, F.lit(size)))))
    return _with(tokens, runs)


def fingerprints(tokens: Column) -> Column:
    """The smallest gram hash of each window of ``WINDOW`` words, by the window's place."""
    return _grams(_grams(tokens, GRAM, F.xxhash64), WINDOW - GRAM + 1, F.array_min)


def _whole(size: Column, tokens: Column) -> Column:
    """An item that is shorter than a window is one window; ``size`` tells it from longer grams."""
    return F.xxhash64(size, tokens)


def _sized(df: DataFrame, count: int) -> DataFrame:
    return F.broadcast(df) if count <= BROADCAST_ROWS else df


def _windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, size, window, print`` for every window of every item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("tokens"))
    long = items.filter(F.size("tokens") >= WINDOW).select(
        "item_id", F.lit(WINDOW).alias("size"),
        F.inline(F.arrays_zip(_grams(F.col("tokens"), WINDOW, lambda w: F.array_join(w, " ")).alias("window"),
                              fingerprints(F.col("tokens")).alias("print"))))
    short = items.filter(F.size("tokens").between(1, WINDOW - 1)).select(
        "item_id", F.size("tokens").alias("size"), F.array_join("tokens", " ").alias("window"),
        _whole(F.size("tokens"), F.col("tokens")).alias("print"))
    return long.unionByName(short).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, hits, items``.

    ``hits`` holds the places (from 1) of words inside any occurrence of a benchmark window and
    ``items`` the ids, as text and sorted, of the items whose windows occur.  Missing and empty texts
    have no words and no hits; items without words never match; those without
    an id do, but are not listed; repeated rows each get a row.

    Only fingerprints are compared across the whole corpus.  Texts are joined with the keys of those
    that share one, and only their matching windows are compared as words.
    """
    checkpoint_dir(docs.sparkSession)
    windows = _windows(benchmark).checkpoint()
    n_windows = windows.count()
    short_sizes = sorted(r[0] for r in windows.filter(F.col("size") < WINDOW).select("size").distinct().collect())
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), "text")
    key = F.xxhash64("doc_id", "text")

    def prints_of(tokens: Column) -> list[tuple[int, Column]]:
        """(window size, fingerprint of the window at each place)."""
        return [(WINDOW, fingerprints(tokens))] + [
            (n, _grams(tokens, n, lambda w, n=n: _whole(F.lit(n), w))) for n in short_sizes]

    known = windows.select("print").distinct()
    tokens = F.col("tokens")
    every = F.array_distinct(F.concat(*[F.coalesce(p, F.array().cast("array<bigint>")) for _, p in prints_of(tokens)]))
    shared = (rows.select(key.alias("key"), words(F.col("text")).alias("tokens"))
              .select("key", F.explode(every).alias("print"))
              .join(_sized(known, n_windows), "print")
              .groupBy("key").agg(F.collect_set("print").alias("shared")))

    def places(size: int, prints: Column) -> Column:
        at = F.transform(prints, lambda p, i: F.when(F.array_contains("shared", p), F.struct(
            (i + 1).alias("place"), F.lit(size).alias("size"),
            F.array_join(F.slice(tokens, i + 1, F.lit(size)), " ").alias("window"))))
        return F.coalesce(F.filter(at, lambda x: x.isNotNull()),
                          F.array().cast("array<struct<place: int, size: int, window: string>>"))

    candidates = F.when(F.col("shared").isNotNull(), F.concat(*[places(n, p) for n, p in prints_of(tokens)]))
    found = (rows.withColumn("key", key).join(shared, "key", "left")
             .select("doc_id", "shared", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("tokens"))
             .select("doc_id", "row", F.size("tokens").alias("n_words"),
                     F.explode_outer(candidates).alias("at"))
             .select("doc_id", "row", "n_words", "at.place", "at.size", "at.window"))
    items = windows.select("size", "window", "item_id", F.lit(True).alias("known"))
    covered = F.sequence(F.col("place"), F.col("place") + F.col("size") - 1)
    return (found.join(_sized(items, n_windows), ["size", "window"], "left")
            .groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                F.array_distinct(F.flatten(F.collect_set(F.when(F.col("known"), covered)))).alias("hits"),
                F.array_sort(F.collect_set("item_id")).alias("items"))
            .drop("row"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
