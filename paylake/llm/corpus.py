"""Shared access to the corpus tables and to the text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows and bytes of the parts in which an Arrow batch is worked on: words take far more memory as
#: Python objects than as text, and some texts are long.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder (a file or a folder of part files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_rows(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """Only the ``keep`` columns and the text, with a missing text read as the empty text."""
    return docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("text"))


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, in order, within ``BATCH_ROWS`` and ``BATCH_BYTES``; a longer row stands alone."""
    if batch.num_rows > 1 and (batch.num_rows > BATCH_ROWS or batch.nbytes > BATCH_BYTES):
        half = batch.num_rows // 2
        yield from small_parts(batch.slice(0, half))
        yield from small_parts(batch.slice(half))
    elif batch.num_rows:
        yield batch


def map_batches(rows: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run a batch function over every Arrow batch of ``rows``.

    ``make`` is called once per task, on the executor, and returns the function for its batches:
    what it loads or builds is shared by all batches of the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = make()
        for batch in batches:
            yield from map(handle, small_parts(batch))
    return rows.mapInArrow(run, schema)


def remainder(id_col: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: which part of the rows an id falls in."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, usable: Column, max_rows: int) -> DataFrame:
    """``text, target`` of at most ``max_rows`` labelled documents to fit a classifier on.

    Of more labelled rows, those with the smallest id hashes are taken, so the sample does not depend
    on how the tables are partitioned.  Only the ids and labels of the sample are sent to the scan.
    """
    chosen = (labels.filter(F.col(target).isNotNull() & usable)
              .select(F.col("doc_id").alias("_id"), F.col(target).cast("int").alias("target"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "target"))
