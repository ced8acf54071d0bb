"""Session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; all are plain Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Running counts keep a row per key for good, which must not fill the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dnsstats", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session with neither set gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local
    folder is not visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="dnsstats-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder for one run."""
    base = shared_dir(spark)
    return _join(base, f"dnsstats-{purpose}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def checkpointed(df):
    """``df`` computed once and saved to the shared checkpoint folder, with
    its lineage cut.

    Used where a result feeds several branches of a plan and recomputing it
    would repeat expensive work (a Python stage is never shared between
    branches by Spark's exchange reuse).  The saved copy is reliable storage,
    so losing an executor afterwards does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, purpose: str):
    """``df`` written to the shared folder as Parquet and read back.

    For small tables that decide which rows of a large one are read: Spark
    then knows their real size when it plans the join, and sends them to the
    large table's tasks instead of shuffling it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
