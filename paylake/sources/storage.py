"""Writing stored tables safely.

Overwriting a path from a DataFrame that still reads it destroys the data, so every overwrite
first checks that the target is not among the DataFrame's inputs.  Counts are taken from the
write itself with an ``Observation`` instead of a second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def refuse_self_overwrite(df: DataFrame, target: str) -> None:
    """Raise if ``df`` reads any file under ``target``."""
    root = _norm(target) + "/"
    for f in df.inputFiles():
        if (_norm(f) + "/").startswith(root):
            raise ValueError(f"refusing to overwrite {target}: it is an input of the data written")


def folder_name(value) -> str:
    """A partition value as Spark writes it in folder names: special characters as ``%XX``."""
    return "".join(f"%{ord(c):02X}" if c in '"#%\'*/:=?\\\x7f{[]^' or ord(c) < 32 else c for c in str(value))


#: Stands for the empty text in the names of partition folders, where Spark would read it as null.
EMPTY_TEXT = "(empty text)"


def to_partition(column: str) -> Column:
    """A text as a partition value; :func:`from_partition` gives it back, the empty text included."""
    return F.when(F.col(column) == "", EMPTY_TEXT).otherwise(F.col(column)).alias(column)


def from_partition(column: str) -> Column:
    return F.when(F.col(column) == EMPTY_TEXT, "").otherwise(F.col(column)).alias(column)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                  dynamic: bool = False) -> int:
    """Write ``df`` as Parquet and return the number of rows written, counted during the write."""
    if mode == "overwrite":
        refuse_self_overwrite(df, path)
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def read_parquet_or_empty(spark, path: str, schema, merge_schema: bool = False) -> DataFrame:
    """Read a stored table; a missing or never-written folder reads as an empty table."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    try:
        if not merge_schema:
            reader = reader.schema(schema)  # a partition column keeps its declared type
        found = reader.parquet(path)
        found.limit(0).count()
        return found
    except Exception as exc:  # missing path or folder without data files
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "does not exist" in text:
            return spark.createDataFrame([], schema)
        raise


def rewrite_partitions(spark, content: DataFrame, path: str, column: str, touched: list, schema) -> int:
    """Replace the ``column`` partitions listed in ``touched`` with ``content`` (which must be
    cut from its lineage if it was read from ``path``).  A touched partition without rows is
    overwritten with an empty file set, so it reads as empty; other partitions stay as they are.
    """
    written = write_counted(content, path, mode="overwrite", partition_by=[column], dynamic=True)
    present = {r[0] for r in content.select(column).distinct().collect()}
    empty = spark.createDataFrame([], schema).drop(column)
    for value in touched:
        if value not in present:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else folder_name(value)
            empty.write.mode("overwrite").parquet(f"{path}/{column}={folder}")
    return written


def current_version(spark, path: str) -> str | None:
    """Folder of the version that readers of a versioned table see; None before the first."""
    last = read_parquet_or_empty(spark, f"{path}/versions", "version bigint").agg(F.max("version")).first()[0]
    return None if last is None else f"{path}/version-{last}"


def write_version(df: DataFrame, path: str, partition_by=None) -> int:
    """Write a versioned table anew and return its number of rows.

    The rows go to a folder of their own; readers switch to it by one small file that is written
    last.  A job that stops before that leaves the old version in use, and ``df`` may read it.
    Older versions stay until someone deletes their folders.
    """
    spark = df.sparkSession
    now = current_version(spark, path)
    number = 1 if now is None else int(now.rsplit("-", 1)[1]) + 1
    written = write_counted(df, f"{path}/version-{number}", partition_by=partition_by)
    spark.range(number, number + 1, 1, 1).select(F.col("id").alias("version")).write.mode("append").parquet(f"{path}/versions")
    return written
