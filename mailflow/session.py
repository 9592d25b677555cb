"""Spark session set-up shared by the command line and the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# live jobs keep their never-expiring state in RocksDB rather than on the
# executor heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints of intermediate results are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Building the parse expressions makes a few hundred column calls; recording
    # the Python call site of each for error messages doubles the cost of
    # building every job.  Set it back to "true" when debugging a job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "mailflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server owns the checkpoint folder.
        context = None
    if not root:
        if context is None or not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="mailflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used where one intermediate result feeds two branches of a plan (rows
    and their bucket totals): without it Spark would compute the
    intermediate, and everything below it, once per branch.  The checkpoint
    keeps the result's partitioning, so the branches need no new shuffle,
    and it cuts the lineage, so a lost executor costs a re-read rather than
    a recomputation from the raw files.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's intermediate tables and stream checkpoints.

    It lies below ``spark.checkpoint.dir``, the shared folder the cluster
    names for this.  Only a local session without that setting gets a
    private temporary folder instead, which is then also set as the
    checkpoint folder.
    """
    root = _checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")
