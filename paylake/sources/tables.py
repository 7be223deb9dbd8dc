"""Read the raw tables of a folder with their declared schemas.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder (a file or a
directory of part files).  Column selection and filters applied downstream reach the scan:
Catalyst prunes the read schema and pushes predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfers")


def core_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "core_ledger")


def wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wallets")


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "merchants")


def merchant_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "merchant_feed")


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read a table as a file stream: every Parquet file named like the table that appears in
    the folder, or in a directory named like the table, is ingested once, in order of arrival."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
