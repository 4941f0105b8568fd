"""Session construction and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
use the folder the cluster names in ``spark.checkpoint.dir``. It is read from
the running session; only a local-mode session with no setting gets a fresh
private folder, so that tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication keys, running sums) lives in RocksDB on
    # local disk instead of the executor heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starling", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on: UTC clock, ANSI, AQE."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    """Root of the shared working folder, also used for ``DataFrame.checkpoint``.

    On a cluster this must come from ``spark.checkpoint.dir``. A local-mode
    session without the setting gets a new private folder.
    """
    root = _checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starling-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working folder for one job run's outputs."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
