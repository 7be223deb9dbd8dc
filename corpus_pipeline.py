"""Prepare a text corpus for training a language model, one stage after the other.

Each stage is a function of (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents:

1. leave out documents of poor quality,
2. keep one document of each group of near-duplicates,
3. leave out documents that hold benchmark passages,
4. mask credentials,
5. encode the texts as token ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import table
from paylake.llm.quality import THRESHOLD, score_quality, training_texts
from paylake.llm.secrets import mask_secrets
from paylake.llm.sentencepiece_bpe import encode_decode, read_model
from paylake.llm.simhash import near_duplicates
from paylake.llm.winnowing import benchmark_hits
from paylake.session import checkpoint_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` of id and text: rows may share an id or lack one."""
    return docs.withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def _only(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is in the ``_key`` column of ``keys``."""
    return keyed.join(keys, "_key", "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keyed = _keyed(docs)
    sample = training_texts(docs, table(spark, tables_dir, "labels"))
    scores = score_quality(keyed.select(F.col("_key").alias("doc_id"), "text"), docs, sample)
    return _only(keyed, scores.filter(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias("_key"))).drop("_key")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row: of the smallest id, or without an id if all lack one."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, id_col="_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    rows = keyed.groupBy("_key", "doc_id").agg(F.count("*").alias("copies"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_key", "copies"))
    kept = (rows.join(groups, "_key").groupBy("component_id").agg(smallest.alias("kept"))
            .select("kept._key", "kept.copies").checkpoint())
    # Only rows that are there several times are shuffled with their texts.
    single = _only(keyed, kept.filter("copies = 1"))
    repeated = _only(keyed, kept.filter("copies > 1")).dropDuplicates(["_key"])
    return single.unionByName(repeated).drop("_key")


def leave_out_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    keyed = _keyed(docs)
    hits = benchmark_hits(keyed, table(spark, tables_dir, "benchmark"), id_col="_key")
    return _only(keyed, hits.filter(F.size("hits") == 0).select(F.col("doc_id").alias("_key"))).drop("_key")


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with masks in place of credentials."""
    return mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, the token ids of the text and how many there are."""
    return encode_decode(docs, read_model()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", leave_out_benchmark_passages),
    ("secret scan", mask_credentials),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Results lie in a new folder beside the session's checkpoints, one sub-folder a stage.
    """
    root = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        out = f"{root}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
