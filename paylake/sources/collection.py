"""The merchant collection stored as Parquet files, one partition folder per load batch.

* A load only adds files: documents whose id is already stored are left out, so retrying a load
  adds no copies and no stored document is ever touched.
* Batches may carry different field sets; a scan merges them by name under the declared
  schema, keeping any extra fields after the declared ones.  Absent fields read as null.
* Emptying or reloading the collection writes a new version beside the old one and switches to it at
  the end, so a job that stops halfway loses no document.
* Document ids are hashes of the batch and the document's origin, so they survive task and
  job retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import schemas
from paylake.sources import storage

ID_HEX_DIGITS = 24
#: Spark parses JSON text of up to 128 MiB, less what its own form of the document adds.
MAX_WHOLE_FILE = 100 << 20


def read_json_documents(spark: SparkSession, files: str, arrays: bool = False) -> DataFrame:
    """The documents of JSON files as text: ``_source_file`` and ``doc``, one row a document.

    Files with one document per line are the form to use at scale: each splits across tasks.  With
    ``arrays=True`` a file may hold an array of documents.  If every document has a line of its own,
    such a file splits as well; otherwise one task reads it whole, and one above ``MAX_WHOLE_FILE``
    bytes raises an error.  Text that is no such array comes back as one row, so that the checks of
    :mod:`paylake.sources.feed` can set it aside.
    """
    def read(paths, whole: bool) -> DataFrame:
        return spark.read.text(paths, wholetext=whole).select(F.col("_metadata.file_path").alias("_source_file"), F.col("value").alias("doc"))

    if not arrays:
        return read(files, False).filter(F.trim("doc") != "")
    # Brackets and commas of the array stand at the ends of its lines.
    lines = read(files, False).select("_source_file", F.regexp_replace(F.regexp_replace("doc", r"^\s*\[?\s*", ""), r"\s*[,\]]?\s*$", "").alias("doc"),
                                      F.col("doc").rlike(r"^\s*\[").alias("opens"), F.col("doc").rlike(r"\]\s*$").alias("closes"))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("doc")).startswith("OBJECT"), F.lit(False))
    by_line = (F.count_if((F.col("doc") != "") & ~is_object) == 0) & (F.count_if("opens") == F.count_if("closes"))
    # Names of files, not their content: only those that have to be read whole.
    others = [r[0] for r in lines.groupBy("_source_file").agg(by_line.alias("by_line")).filter("NOT by_line").collect()]
    lines = lines.filter("doc <> ''").select("_source_file", "doc")
    if not others:
        return lines
    parsed = F.try_parse_json(F.when(F.octet_length("doc") <= MAX_WHOLE_FILE, F.col("doc")).otherwise(F.raise_error(F.concat(
        F.lit("put each document on a line of its own; too large to read whole: "), "_source_file"))))
    elements = F.transform(F.try_variant_get(parsed, "$", "array<variant>"), lambda e: F.to_json(e))
    whole = read(others, True).select("_source_file", F.explode(F.coalesce(elements, F.array("doc"))).alias("doc"))
    return lines.filter(~F.col("_source_file").isin(others)).unionByName(whole)


def conform(df: DataFrame) -> DataFrame:
    """Project stored documents onto the declared schema, extra fields last (sorted)."""
    present = set(df.columns)
    declared = [(F.col(f.name).cast(f.dataType) if f.name in present
                 else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.MERCHANTS.fields]
    extra = sorted(c for c in df.columns if c not in set(schemas.MERCHANT_COLUMNS))
    return df.select(*declared, *extra)


def scan(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents of every batch; an empty or unwritten collection has no rows."""
    folder = storage.current_version(spark, path)
    if folder is None:
        return spark.createDataFrame([], schemas.MERCHANTS)
    return conform(storage.read_parquet_or_empty(spark, folder, schemas.MERCHANTS, merge_schema=True))


def document_id(*parts: Column) -> Column:
    """A stable id derived from the parts that identify a document's origin."""
    return F.substring(F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256),
                       1, ID_HEX_DIGITS)


def with_ids(docs: DataFrame, batch: Column) -> DataFrame:
    """Give documents without an id a ``_batch`` and a stable ``_id``.

    The id hashes the batch, the whole document and the document's position in the input, so
    identical documents stay distinct.  The input is first stored with a reliable checkpoint:
    its partitioning, and with it every position, is then fixed, and a retried task or job
    assigns the same ids.  No step groups the copies of a document together, so a document
    repeated millions of times costs nothing extra.
    """
    fields = [c for c in docs.columns if c not in ("_id", "_batch")]
    body = F.to_json(F.struct(*[F.col(c) for c in fields]))
    stored = docs.checkpoint()
    return (stored.withColumn("_batch", batch.cast("bigint"))
            .withColumn("_id", document_id(F.lit("doc"), F.col("_batch"), body,
                                           F.monotonically_increasing_id())))


def append(path: str, docs: DataFrame) -> int:
    """Add documents that carry ``_id`` and ``_batch``, but for those whose id is stored already."""
    spark = docs.sparkSession
    if storage.current_version(spark, path) is None:
        reset(spark, path)
    folder = storage.current_version(spark, path)
    ordered = docs.select("_id", "_batch", *[c for c in docs.columns if c not in ("_id", "_batch")])
    stored = storage.read_parquet_or_empty(spark, folder, "_id string")
    return storage.write_counted(ordered.join(stored, "_id", "left_anti"), folder, mode="append", partition_by=["_batch"])


def reset(spark: SparkSession, path: str) -> None:
    """Empty the collection; a scan afterwards returns the declared schema and no rows."""
    storage.write_version(spark.createDataFrame([], schemas.MERCHANTS), path, partition_by=["_batch"])


def reload(spark: SparkSession, path: str, seeds: DataFrame) -> int:
    """Store the seed documents in place of all others; reruns leave the same data.

    The seeds may come from the collection itself.
    """
    return storage.write_version(conform(seeds), path, partition_by=["_batch"])


def count_documents(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("document_count"))
