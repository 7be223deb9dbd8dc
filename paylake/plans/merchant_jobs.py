"""Merchant collection jobs: searches over the stored collection, feed validation, loads,
reloads, schema evolution and upserts by tax id.

The ``merchants`` table of a folder is the collection as stored; jobs that change the
collection work on a copy under the lake root (see :func:`paylake.session.lake_root`) and
never write into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import schemas
from paylake.operators import merchants as ops
from paylake.operators import similar_names
from paylake.session import checkpoint_dir, lake_root
from paylake.sources import collection, feed, storage, tables

# The sparse document of the insert / look-up / count round trip.
SPARSE_DOCUMENT = {"name": "Bodega de Prueba", "merchant_type": "bodega", "district": "Lima",
                   "monthly_amount": 1500.0, "is_active": True, "environment": "docker"}


def _merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection.conform(tables.merchants(spark, tables_dir))


def collection_path(spark: SparkSession, tables_dir: str) -> str:
    return lake_root(spark, tables_dir) + "/merchants"


def quarantine_path(spark: SparkSession, tables_dir: str) -> str:
    return lake_root(spark, tables_dir) + "/merchant_feed_quarantine"


def premium_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.premium_merchants(_merchants(spark, tables_dir))


def high_value_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.high_value_delivery(_merchants(spark, tables_dir))


def merchants_of_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merchants_of_types(_merchants(spark, tables_dir))


def billing_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.billing_by_type(_merchants(spark, tables_dir))


def merchants_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merchants_by_district(_merchants(spark, tables_dir))


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_documents(_merchants(spark, tables_dir))


def scan_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document of every batch under the declared (widened) schema."""
    return collection.scan(spark, tables.table_path(tables_dir, "merchants"))


def find_first(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The first document named ``name``; by default the name of the document with the
    highest ``_id``, chosen inside the query rather than on the driver."""
    docs = _merchants(spark, tables_dir)
    if name is not None:
        return ops.find_first(docs, name)
    target = docs.orderBy(F.desc("_id")).limit(1).select(F.col("name").alias("_target"))
    # ``target`` has exactly one row, so broadcasting it is bounded by construction.
    matches = docs.join(F.broadcast(target), docs["name"] == target["_target"]).drop("_target")
    return matches.orderBy("_batch", "_id").limit(1)


def merchant_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.field_profile(_merchants(spark, tables_dir))


def duplicate_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_tax_ids(_merchants(spark, tables_dir))


def latest_merchant_by_tax_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_by_tax_id(_merchants(spark, tables_dir))


def menu_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.menu_price_summary(_merchants(spark, tables_dir))


def coverage_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.coverage_zone_counts(_merchants(spark, tables_dir))


def district_merchant_payment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.district_merchant_payment_overlap(_merchants(spark, tables_dir),
                                                 tables.payments(spark, tables_dir))


# ---------------------------------------------------------------- feed and collection writes

def validate_feed(spark: SparkSession, feed_rows: DataFrame, quarantine_dir: str) -> DataFrame:
    """Check feed rows, store the rejected ones with their reason and return the checked rows
    (cut from their lineage so that later steps do not parse the JSON again).  A batch delivered
    again replaces its old rejects, also when it has none now."""
    checked = feed.check(feed_rows).checkpoint()
    rejected = checked.filter(~F.col("accepted")).select("feed_id", "batch_id", "received_at", "doc",
                                                         "reason")
    batches = [r.batch_id for r in checked.select("batch_id").distinct().collect()]
    storage.rewrite_partitions(spark, rejected, quarantine_dir, "batch_id", batches, rejected.schema)
    return checked


def feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every feed row, quarantining the rejected rows with their reason."""
    checkpoint_dir(spark)
    checked = validate_feed(spark, tables.merchant_feed(spark, tables_dir),
                            quarantine_path(spark, tables_dir))
    return checked.select("feed_id", "batch_id", "accepted", "reason")


def feed_documents(checked: DataFrame) -> DataFrame:
    """Accepted feed documents as collection documents: ``_batch`` is the feed batch and
    ``_id`` hashes the feed row, so a retried load gives the same ids."""
    docs = feed.documents(checked, feed.unknown_fields(checked))
    return (docs.withColumn("_batch", F.col("batch_id"))
            .withColumn("_id", collection.document_id(F.lit("feed"), F.col("batch_id"), F.col("feed_id"))))


def load_feed(spark: SparkSession, path: str, checked: DataFrame) -> DataFrame:
    """Append accepted feed documents to the collection at ``path``; returns the new ids."""
    docs = feed_documents(checked).checkpoint()
    collection.append(path, docs.drop("feed_id", "batch_id", "received_at"))
    return docs.select("feed_id", "_id", F.upper("merchant_type").alias("merchant_type_upper"))


def load_json_files(spark: SparkSession, files: str, path: str, quarantine_dir: str, arrays: bool = True) -> DataFrame:
    """Append the documents of JSON files to the collection at ``path`` as a new batch.

    Every field is kept, known or not, with the type its values have.  Documents that are no
    JSON object, or hold a known field of another type, go to ``quarantine_dir`` with the reason.
    Returns the stored documents.
    """
    batch = collection.scan(spark, path).agg(F.coalesce(F.max("_batch") + 1, F.lit(1))).first()[0]
    checked = feed.check(collection.read_json_documents(spark, files, arrays)).checkpoint()
    rejected = checked.filter(~F.col("accepted")).select("_source_file", "doc", "reason", F.lit(batch).alias("_batch"))
    storage.rewrite_partitions(spark, rejected, quarantine_dir, "_batch", [batch], rejected.schema)
    docs = feed.documents(checked, feed.unknown_fields(checked)).drop("_source_file")
    new = collection.with_ids(docs, F.lit(batch))
    collection.append(path, new)
    return new


def _fresh_collection(spark: SparkSession, tables_dir: str) -> str:
    """Reload the working collection from the stored merchants, so a job starts from them."""
    checkpoint_dir(spark)
    path = collection_path(spark, tables_dir)
    collection.reload(spark, path, tables.merchants(spark, tables_dir))
    return path


def merchant_collection_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed into the collection: accepted rows get a new id, rejected rows are
    quarantined, stored documents stay as they are."""
    path = _fresh_collection(spark, tables_dir)
    checked = validate_feed(spark, tables.merchant_feed(spark, tables_dir),
                            quarantine_path(spark, tables_dir))
    return load_feed(spark, path, checked)


def merchant_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the collection and store the seed documents again; returns the stored count."""
    path = _fresh_collection(spark, tables_dir)
    return collection.scan(spark, path).agg(F.count(F.lit(1)).alias("merchant_count"))


def merchant_append_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append feed documents with new fields, then describe the widened collection: every
    field, its Spark type and how many documents hold a value in it."""
    path = _fresh_collection(spark, tables_dir)
    checked = validate_feed(spark, tables.merchant_feed(spark, tables_dir),
                            quarantine_path(spark, tables_dir))
    load_feed(spark, path, checked)
    return describe_fields(collection.scan(spark, path))


def describe_fields(docs: DataFrame) -> DataFrame:
    """One row per top-level field: name, Spark type and non-null count (one pass)."""
    counts = docs.agg(*[F.count(F.col(c)).alias(f"filled__{c}") for c in docs.columns])
    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    long_form = (counts.unpivot([], counts.columns, "field_name", "non_null")
                 .withColumn("field_name", F.regexp_replace("field_name", "^filled__", "")))
    mapping = F.create_map(*[x for name in docs.columns for x in (F.lit(name), F.lit(types[name]))])
    return long_form.select("field_name", mapping[F.col("field_name")].alias("data_type"),
                            F.col("non_null").cast("bigint"))


def insert_lookup_count(spark: SparkSession, path: str, document: dict) -> DataFrame:
    """Append one document as a new batch, then look it up by name and count the collection."""
    current = collection.scan(spark, path)
    next_batch = current.agg(F.coalesce(F.max("_batch") + 1, F.lit(1)).alias("_batch"))
    row = spark.createDataFrame([document], schema=_schema_for(document))
    # ``next_batch`` is one row: the join only attaches the batch number.
    new = collection.with_ids(row.join(F.broadcast(next_batch)), F.col("_batch")).checkpoint()
    collection.append(path, new)
    docs = collection.scan(spark, path)
    first = ops.find_first(docs, document["name"]).select(
        F.col("name").alias("found_name"), "merchant_type", "environment")
    total = collection.count_documents(docs)
    return first.join(F.broadcast(total))


def _schema_for(document: dict):
    declared = {f.name: f for f in schemas.MERCHANT_FIELDS.fields}
    from pyspark.sql import types as T
    return T.StructType([declared.get(k, T.StructField(k, T.StringType())) for k in document])


def merchant_insert_lookup_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip on a fresh copy of the stored collection: insert the sparse document,
    find it by name and count the documents."""
    path = _fresh_collection(spark, tables_dir)
    return insert_lookup_count(spark, path, SPARSE_DOCUMENT)


def upsert_by_tax_id(docs: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """The collection after merging feed documents by tax id.

    Per tax id the current document is the accepted feed document with the highest
    (batch_id, feed_id), else the stored document with the highest (_batch, _id).  Documents
    without a tax id are all kept.  Adds ``source`` ('feed' or 'collection').  The pick
    is a max over a ranking struct, reduced map-side before the shuffle by tax id.
    """
    stored = collection.conform(docs)
    incoming = collection.conform(feed_docs.drop("received_at"))
    cols = stored.columns + [c for c in incoming.columns
                             if c not in set(stored.columns) | {"feed_id", "batch_id"}]

    def pad(df: DataFrame) -> list:
        return [F.col(c) if c in df.columns else F.lit(None).cast(incoming.schema[c].dataType
                                                                  if c in incoming.columns
                                                                  else "string").alias(c)
                for c in cols]

    stored_rank = F.struct(F.lit(0).alias("from_feed"), F.col("_batch").alias("batch"),
                           F.col("_id").alias("doc_id"), F.lit(None).cast("bigint").alias("feed_id"))
    feed_rank = F.struct(F.lit(1).alias("from_feed"), F.col("batch_id").alias("batch"),
                         F.lit(None).cast("string").alias("doc_id"), F.col("feed_id").alias("feed_id"))
    candidates = (stored.select(*pad(stored), stored_rank.alias("_rank"))
                  .unionByName(incoming.select(*pad(incoming), feed_rank.alias("_rank"))))
    winners = (candidates.filter(F.col("tax_id").isNotNull())
               .groupBy("tax_id")
               .agg(F.max_by(F.struct(*[c for c in cols if c != "tax_id"]), F.col("_rank")).alias("d"),
                    F.max("_rank").alias("_best"))
               .select(*[F.col("tax_id") if c == "tax_id" else F.col(f"d.{c}").alias(c) for c in cols],
                       F.when(F.col("_best.from_feed") == 1, "feed").otherwise("collection").alias("source")))
    # A document without a tax id that an earlier run of this merge stored is not added again.
    loaded = stored.select(F.col("_id").alias("_stored"))
    fresh = candidates.join(loaded, (F.col("_id") == F.col("_stored")) & (F.col("_rank.from_feed") == 1), "left_anti")
    untouched = (fresh.filter(F.col("tax_id").isNull())
                 .select(*cols, F.when(F.col("_rank.from_feed") == 1, "feed").otherwise("collection").alias("source")))
    return winners.unionByName(untouched)


def merchant_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accepted feed documents into a fresh copy of the collection by tax id, rewrite
    the collection with one document per tax id and report each tax id's current profile."""
    path = _fresh_collection(spark, tables_dir)
    checked = validate_feed(spark, tables.merchant_feed(spark, tables_dir),
                            quarantine_path(spark, tables_dir))
    merged = upsert_by_tax_id(collection.scan(spark, path), feed_documents(checked)).checkpoint()
    collection.reload(spark, path, merged.drop("source"))
    return (merged.filter(F.col("tax_id").isNotNull())
            .select("tax_id", "source", "name", "merchant_type", "rating", "monthly_amount"))


def same_merchant_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles to review for merging: similar names in one district without a common tax id."""
    return similar_names.same_merchant_profiles(tables.merchants(spark, tables_dir))
