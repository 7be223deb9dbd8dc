"""Count the tokens of texts, with counts kept by the digest of their content.

Counting is slow and corpora repeat themselves, within one run and from run to run.  Counts are
therefore stored in a table under two digests: one of the content and one of the tokenizer with its
version.  A run looks its texts up there, encodes every missing text once, however many rows hold
it, and appends the new counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import map_batches, table, text_rows
from paylake.session import checkpoint_dir, lake_root
from paylake.sources import storage

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 1024
#: Missing contents are sent to every executor up to this many (about 100 bytes each), else joined by a shuffle.
BROADCAST_ROWS = 500_000
#: A content that more than this share of all rows has: there are at most 1,000 of them.
HOT_SHARE = 0.001
#: Texts encoded at a time: the library keeps far more than the ids of each.
TEXTS_AT_ONCE = 64
#: Where a single space follows a word, the byte-level pattern always starts a new one: no token crosses this place.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
WORDS_AT_ONCE = 1000
#: Words whose counts are remembered by a task, and the longest one worth remembering.
REMEMBERED = 300_000
REMEMBER_CHARS = 64


def default_tokenizer() -> str:
    """The public byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def words_stand_apart(model: bytes) -> bool:
    """Whether a tokenizer file encodes the words of a text independently of each other."""
    rules = json.loads(model)
    cut = rules.get("pre_tokenizer") or {}
    return (rules.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in rules.get("added_tokens") or []))


def word_by_word(count: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """Count texts as the sums of their words, so that a frequent word is encoded once and not wherever it stands."""
    known: dict[str, int] = {}

    def total(texts: list[str]) -> list[int]:
        cut = [WORD_START.split(text) for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = list({word for words in cut for word in words}.difference(known))
        for k in range(0, len(new), WORDS_AT_ONCE):
            known.update(zip(new[k:k + WORDS_AT_ONCE], count(new[k:k + WORDS_AT_ONCE])))
        totals = [sum(map(known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > REMEMBER_CHARS:
                del known[word]
        return totals
    return total


def counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts; no begin, end or other tokens are added."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return word_by_word(count) if words_stand_apart(model) else count


def tokenizer_version(kind: str, model: bytes) -> str:
    """Digest of the tokenizer's file and the version of the library that reads it."""
    from importlib.metadata import version

    library = "sentencepiece" if kind == ".model" else "tokenizers"
    return sha256(f"{library} {version(library)} ".encode() + model).hexdigest()


def _encoded(missing: DataFrame, kind: str, model: bytes) -> DataFrame:
    """``content, n_tokens`` for rows of ``content, text``."""
    def make():
        count = counter(kind, model)

        def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(1).to_pylist()
            counts = [n for k in range(0, len(texts), TEXTS_AT_ONCE) for n in count(texts[k:k + TEXTS_AT_ONCE])]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["content", "n_tokens"])
        return handle
    return map_batches(missing.select("content", "text"), make, "content binary, n_tokens bigint")


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, normalised: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``cache`` is the folder of stored counts, made on first use.  ``tokenizer`` is a file of the
    ``tokenizers`` library (``.json``) or of ``sentencepiece`` (``.model``).  Texts that are equal once
    ``normalised`` share a count: give only a function that cannot change it, such as lower-casing for
    a tokenizer that ignores case.  Missing texts count as empty ones; repeated rows each get a row.

    A stopped run may have stored some counts or none; either way the next one completes them.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    kind = os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as file:
        model = file.read()
    path = f"{cache}/tokenizer={tokenizer_version(kind, model)}"

    def known() -> DataFrame:  # runs at the same time may have stored a content twice
        return storage.read_parquet_or_empty(spark, path, "content binary, n_tokens bigint")

    texts = (text_rows(docs, F.col("doc_id").cast("bigint").alias("doc_id"))
             .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), normalised(F.col("text")).alias("text"))
             .withColumn("content", F.unhex(F.sha2("text", 256))))
    rows = texts.select("doc_id", "n_bytes", "content").checkpoint()
    contents = rows.groupBy("content").agg(F.count("*").alias("rows")).checkpoint()
    missing = contents.join(known(), "content", "left_anti").select("content").checkpoint()
    n_missing = missing.count()
    if n_missing:
        wanted = F.broadcast(missing) if n_missing <= BROADCAST_ROWS else missing
        # Copies within a task are dropped before the shuffle, so a text of many rows stays small.
        once = texts.select("content", "text").join(wanted, "content", "left_semi").dropDuplicates(["content"])
        _encoded(once, kind, model).write.mode("append").parquet(path)

    counts = contents.join(known(), "content").groupBy("content", "rows").agg(F.first("n_tokens").alias("n_tokens")).checkpoint()
    total = counts.agg(F.sum("rows")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("rows") > HOT_SHARE * total).select("content", "n_tokens"))
    common = rows.join(hot, "content", "left")
    rest = common.filter("n_tokens is null").drop("n_tokens").join(counts.select("content", "n_tokens"), "content")
    return common.filter("n_tokens is not null").unionByName(rest).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(table(spark, tables_dir, "documents"), f"{lake_root(spark, tables_dir)}/token-counts", default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
