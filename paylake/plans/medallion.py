"""The batch flow from raw payments to bronze, silver and gold, with stored layers.

* bronze: every raw row, unchanged, under the declared schema;
* silver: the valid rows plus amount band, peak-hour flag and fee, partitioned by txn_date;
* gold: the district ranking (top districts) and the hourly fee revenue.

Each stored layer is read back from storage as the input of the next, as a scheduled job
would.  Every overwrite refuses a target that is also its input, and row counts come from the
writes themselves (``Observation``) rather than from extra scans.  Rerunning over the same
input leaves the same tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake import schemas
from paylake.functions import payments as rules
from paylake.operators import metrics
from paylake.operators import payments as ops
from paylake.operators.payments import VERSION_ORDER_SQL
from paylake.operators.sqlparts import BAND, FEE, PEAK, VALID
from paylake.session import checkpoint_dir, lake_root
from paylake.sources import storage, tables

log = logging.getLogger(__name__)

@dataclass(frozen=True)
class Layers:
    """Folders of the stored layers under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/payments"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/payments"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/payments_quarantine"

    @property
    def gold_districts(self) -> str:
        return f"{self.root}/gold/top_districts"

    @property
    def gold_hours(self) -> str:
        return f"{self.root}/gold/fees_by_hour"

    @property
    def daily_dashboard(self) -> str:
        return f"{self.root}/gold/daily_top_districts"


def layers_for(spark: SparkSession, tables_dir: str, flow: str = "medallion") -> Layers:
    return Layers(f"{lake_root(spark, tables_dir)}/{flow}")


# ------------------------------------------------------------------ layer steps

def load_bronze(raw: DataFrame, layers: Layers) -> int:
    """Overwrite bronze with every raw row; returns the rows written."""
    return storage.write_counted(raw.select(*schemas.PAYMENT_COLUMNS), layers.bronze)


def read_bronze(spark: SparkSession, layers: Layers) -> DataFrame:
    return spark.read.schema(schemas.PAYMENTS).parquet(layers.bronze)


def build_silver(spark: SparkSession, layers: Layers) -> dict:
    """Read bronze, overwrite silver (partitioned by txn_date) and report the counts.

    Bronze and silver rows are counted in the same pass that writes silver.
    """
    bronze = read_bronze(spark, layers)
    storage.refuse_self_overwrite(bronze, layers.silver)
    obs = Observation("silver_counts")
    counted = bronze.observe(obs, F.count(F.lit(1)).alias("bronze_rows"),
                             F.count_if(rules.is_valid()).alias("silver_rows"))
    # Rebalancing on the partition column lets AQE cut large dates into files of the advisory
    # size and merge small ones, instead of every task writing a file for every date it saw.
    (ops.silver_transform(counted).withColumn("txn_date", storage.to_partition("txn_date")).hint("rebalance", "txn_date")
     .write.mode("overwrite").partitionBy("txn_date").parquet(layers.silver))
    counts = obs.get
    result = {"bronze_rows": int(counts["bronze_rows"]), "silver_rows": int(counts["silver_rows"])}
    result["dropped_rows"] = result["bronze_rows"] - result["silver_rows"]
    log.info("silver layer: %s", result)
    return result


def read_silver(spark: SparkSession, layers: Layers) -> DataFrame:
    """Silver as stored; txn_date comes back from the partition folders as text."""
    return (spark.read.schema(schemas.SILVER).option("basePath", layers.silver).parquet(layers.silver)
            .withColumn("txn_date", storage.from_partition("txn_date")).select(*schemas.SILVER.fieldNames()))


def build_gold(spark: SparkSession, layers: Layers, k: int = metrics.TOP_DISTRICTS) -> dict:
    """Read silver and overwrite both gold tables; returns their row counts."""
    silver = read_silver(spark, layers)
    districts = storage.write_counted(metrics.top_districts(silver, k), layers.gold_districts)
    hours = storage.write_counted(metrics.fees_by_hour(silver), layers.gold_hours)
    return {"gold_districts": districts, "gold_hours": hours}


def read_gold_districts(spark: SparkSession, layers: Layers) -> DataFrame:
    # Parquet keeps no row order: sort again after reading.
    return (spark.read.parquet(layers.gold_districts)
            .orderBy(F.desc("txn_count"), F.asc_nulls_last("district")))


def read_gold_hours(spark: SparkSession, layers: Layers) -> DataFrame:
    return spark.read.parquet(layers.gold_hours).orderBy(F.desc("fee_revenue"), F.asc_nulls_last("hour_of_day"))


def run_batch(spark: SparkSession, raw: DataFrame, layers: Layers) -> dict:
    """Raw -> bronze -> silver -> gold; each step reads what the previous one stored."""
    written = load_bronze(raw, layers)
    silver = build_silver(spark, layers)
    gold = build_gold(spark, layers)
    return {"bronze": written, "silver": silver["silver_rows"],
            "dropped": written - silver["silver_rows"], **gold}


# ------------------------------------------------------------------ jobs on a folder of tables

def bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw payments in bronze; one row with the number of rows written."""
    written = load_bronze(tables.payments(spark, tables_dir), layers_for(spark, tables_dir))
    return spark.createDataFrame([(written,)], "rows_written bigint")


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze -> silver; returns the stored silver rows."""
    layers = layers_for(spark, tables_dir)
    load_bronze(tables.payments(spark, tables_dir), layers)
    build_silver(spark, layers)
    return read_silver(spark, layers)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze -> silver -> both gold tables; one row per gold table with its size."""
    layers = layers_for(spark, tables_dir)
    load_bronze(tables.payments(spark, tables_dir), layers)
    build_silver(spark, layers)
    sizes = build_gold(spark, layers)
    return spark.createDataFrame(sorted(sizes.items()), "table_name string, rows bigint")


def medallion_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch flow; one row per layer with its row count."""
    counts = run_batch(spark, tables.payments(spark, tables_dir), layers_for(spark, tables_dir))
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "layer string, rows bigint")


def quarantine_invalid_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every invalid payment with its reason apart from silver; returns them."""
    layers = layers_for(spark, tables_dir)
    storage.write_counted(ops.quarantine(tables.payments(spark, tables_dir)), layers.quarantine)
    return spark.read.parquet(layers.quarantine)


def payment_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of each payment with the span in which it was current; returns the spans."""
    path = layers_for(spark, tables_dir).silver.rstrip("/") + "_versions"
    storage.write_counted(ops.version_history(tables.payments(spark, tables_dir)), path)
    return spark.read.parquet(path).select("txn_id", "version_no", "status", "amount", "valid_from", "valid_to")


# ------------------------------------------------------------------ daily dashboard

def _rewrite_dates(spark: SparkSession, content: DataFrame, path: str, touched: DataFrame, schema) -> int:
    """Replace the given txn_date partitions of ``path`` with ``content`` (already cut from
    its lineage); a touched date without rows is overwritten with an empty file set."""
    content = content.withColumn("txn_date", storage.to_partition("txn_date"))
    touched = touched.select(storage.to_partition("txn_date"))
    written = storage.write_counted(content.hint("rebalance", "txn_date"), path, mode="overwrite",
                                    partition_by=["txn_date"], dynamic=True)
    emptied = touched.join(content.select("txn_date").distinct(),
                           touched["txn_date"].eqNullSafe(content["txn_date"]), "left_anti").collect()
    empty = spark.createDataFrame([], schema).drop("txn_date")
    for row in emptied:
        folder = "__HIVE_DEFAULT_PARTITION__" if row.txn_date is None else storage.folder_name(row.txn_date)
        empty.write.mode("overwrite").parquet(f"{path}/txn_date={folder}")
    return written


def refresh_daily_dashboard(payments: DataFrame, path: str, dates: list[str] | None = None,
                            k: int = metrics.TOP_DAILY_DISTRICTS) -> int:
    """Recompute the top-``k`` districts of the given dates (all when None) and rewrite only
    those dates' partitions of the dashboard table; other dates stay untouched.  A date without valid
    payments loses its old rows."""
    source = payments if dates is None else payments.filter(F.col("txn_date").isin(list(dates)))
    ranked = metrics.daily_top_districts(source, k)
    if dates is None:
        dated = ranked.withColumn("txn_date", storage.to_partition("txn_date"))
        return storage.write_counted(dated, path, mode="overwrite", partition_by=["txn_date"])
    spark = payments.sparkSession
    checkpoint_dir(spark)
    asked = spark.createDataFrame([(d,) for d in dates], "txn_date string")
    return _rewrite_dates(spark, ranked.checkpoint(), path, asked, ranked.schema)


def read_daily_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("basePath", path).schema(
        "district string, rank int, txn_count bigint, total_amount double, avg_ticket double, "
        "merchant_txn_count bigint, txn_date string").parquet(path)
        .select(storage.from_partition("txn_date"), "district", "rank", "txn_count", "total_amount", "avg_ticket", "merchant_txn_count"))


def daily_dashboard_refresh(spark: SparkSession, tables_dir: str, dates: list[str] | None = None,
                            k: int = metrics.TOP_DAILY_DISTRICTS) -> DataFrame:
    """Refresh the daily dashboard for ``dates`` (default all) and return those dates' rows."""
    path = layers_for(spark, tables_dir).daily_dashboard
    refresh_daily_dashboard(tables.payments(spark, tables_dir), path, dates, k)
    out = read_daily_dashboard(spark, path)
    return out if dates is None else out.filter(F.col("txn_date").isin(list(dates)))


# ------------------------------------------------------------------ late and corrected payments

STORED_VERSIONS = T.StructType([*schemas.SILVER.fields, T.StructField("_valid", T.BooleanType()),
                                T.StructField("_delivery", T.LongType())])


def _deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Which delivery wrote which dates anew."""
    return storage.read_parquet_or_empty(spark, f"{path}/deliveries", "txn_date string, _delivery bigint")


def _stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """Each date's rows as its last delivery wrote them, invalid current versions included."""
    done = _deliveries(spark, path)
    finished = done.agg(F.max("_delivery")).first()[0] or 0
    last = done.groupBy(F.col("txn_date").alias("_date")).agg(F.max("_delivery").alias("_last"))
    rows = (storage.read_parquet_or_empty(spark, f"{path}/rows", STORED_VERSIONS).filter(F.col("_delivery") <= finished)
            .withColumn("txn_date", storage.from_partition("txn_date")))
    return rows.join(last, F.col("txn_date").eqNullSafe(F.col("_date")) & (F.col("_delivery") == F.col("_last")), "left_semi")


def _switch_dates(spark: SparkSession, path: str, dates: DataFrame, delivery: int) -> None:
    """Make readers take these dates from a delivery; one small file, so all dates switch at once."""
    (dates.select("txn_date", F.lit(delivery).cast("bigint").alias("_delivery")).coalesce(1)
     .write.mode("append").parquet(f"{path}/deliveries"))


def read_merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver rows of a table that :func:`upsert_silver` maintains."""
    return _stored_versions(spark, path).filter("_valid").select(*schemas.SILVER.fieldNames())


def _silver_by_date(merged: DataFrame) -> DataFrame:
    """Current versions as silver stores them, invalid ones without silver columns, gathered by date.

    Rows are gathered first, so that the added columns are not shuffled.
    """
    def gathered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("txn_date", storage.to_partition("txn_date")).hint("rebalance", "txn_date")

    return (ops.silver_transform(gathered(merged.filter("_valid"))).withColumn("_valid", F.lit(True))
            .unionByName(gathered(merged.filter("not _valid")), allowMissingColumns=True))


def upsert_silver(spark: SparkSession, path: str, batch: DataFrame) -> dict:
    """Merge a delivery of payments into a silver table keyed by txn_id.

    Per txn_id the version ingested last wins (greatest status text on ties, then the other
    columns); a transaction whose winning version is invalid leaves silver.  That invalid
    current version is stored too, so an older valid version delivered later cannot bring the
    transaction back.  Only the dates of delivered rows and of stored versions of their transactions
    are written anew, in a folder of the delivery's own; readers switch to it at the end.  A job that
    stops before that changes nothing, and rerunning a delivery changes nothing.
    """
    checkpoint_dir(spark)
    incoming = batch.select(*schemas.PAYMENT_COLUMNS).checkpoint()
    stored = _stored_versions(spark, path).select(*schemas.PAYMENT_COLUMNS)
    old_dates = stored.join(incoming.select("txn_id").distinct(), "txn_id", "left_semi").select("txn_date")
    touched = old_dates.unionByName(incoming.select("txn_date")).distinct().checkpoint()
    affected = stored.join(touched, stored["txn_date"].eqNullSafe(touched["txn_date"]), "left_semi")
    # One shuffle picks the current versions among the delivered rows and the stored ones alike.
    merged = ops.current_versions(affected.unionByName(incoming)).withColumn("_valid", rules.is_valid()).checkpoint()
    delivery = (_deliveries(spark, path).agg(F.max("_delivery")).first()[0] or 0) + 1
    _silver_by_date(merged).write.mode("overwrite").partitionBy("_valid", "txn_date").parquet(f"{path}/rows/_delivery={delivery}")
    _switch_dates(spark, path, touched, delivery)
    return {"delivery": delivery, "dates_rewritten": touched.count()}


def silver_upsert_late(spark: SparkSession, tables_dir: str, on_time_seconds: int = 3600) -> DataFrame:
    """Build silver from the payments that arrived on time, then merge the late arrivals and
    corrections into it; returns the stored silver, one row per valid current transaction.

    Rows ingested within ``on_time_seconds`` of their event time form the first delivery and
    the rest the second, as a daily load followed by a late-data load would see them.
    """
    path = layers_for(spark, tables_dir, "merged").silver
    payments = tables.payments(spark, tables_dir)
    delay = F.unix_micros("ingested_at") - F.unix_micros("ts")
    on_time = F.coalesce(delay <= on_time_seconds * 1_000_000, F.lit(False))
    earlier = _deliveries(spark, path)
    if not earlier.isEmpty():  # start from an empty table: a delivery without rows for every date
        _switch_dates(spark, path, earlier.select("txn_date").distinct(), earlier.agg(F.max("_delivery")).first()[0] + 1)
    upsert_silver(spark, path, payments.filter(on_time))
    upsert_silver(spark, path, payments.filter(~on_time))
    return read_merged_silver(spark, path)


SILVER_UPSERT_LATE_SQL = f"""
SELECT *, {BAND} AS amount_band, {PEAK} AS is_peak_hour, {FEE} AS fee
FROM (SELECT {", ".join(schemas.PAYMENT_COLUMNS)} FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {VERSION_ORDER_SQL}) AS v
        FROM payments) x WHERE v = 1) c
WHERE {VALID}
"""
