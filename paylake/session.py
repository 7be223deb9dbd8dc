"""Session helpers and the shared storage folders the jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "paylake.lake.root"


def build_session(master: str | None = None, app_name: str = "paylake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are handled as UTC instants, AQE re-plans joins and shuffle sizes at run time and
    skew joins are split.  On a cluster leave ``master`` unset and size
    ``spark.sql.shuffle.partitions`` to the data (about 128-256 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A busy user's events are merged into sessions before the shuffle, not all in one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or one already set on the context).  Only when
    neither is set -- a local run -- a folder under the SQL warehouse is registered.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder that all machines share: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Only a local run may do without: its folder lies under the SQL warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = _warehouse(spark) + "/_checkpoints"
    return configured.rstrip("/")


def lake_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Root folder of the stored layers and the merchant collection.

    ``paylake.lake.root`` names it; otherwise it lies beside the checkpoint folder.  When the
    jobs are run for a folder of input tables, each input folder gets its own sub-folder so that
    runs over different inputs never mix.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = shared_root(spark) + "/paylake_lake"
    root = root.rstrip("/")
    if tables_dir is not None:
        tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
        root = f"{root}/{os.path.basename(os.path.normpath(tables_dir))}-{tag}"
    return root


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
