"""Session helpers: building a session for local runs and locating shared work folders.

Jobs that persist intermediate state (stream checkpoints, sinks, lineage cuts)
write below the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster this must be a shared file system (HDFS, object store); the helpers
never fall back to a machine-local folder there. Only a ``local[...]`` session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "blotter") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session (or the SparkContext's
    checkpoint folder). When neither is set and the session is local, a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a shared folder; jobs keep stream state and outputs there."
            )
        root = tempfile.mkdtemp(prefix="blotter-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
