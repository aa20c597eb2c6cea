"""Where jobs keep checkpoints and the tables they write.

A cluster names a shared, reliable folder in ``spark.checkpoint.dir``; every
checkpoint and every table a job stores lives below it, so a lost executor or
a restarted job finds them again.  ``spark.votestar.warehouse.dir`` may name a
different root for stored tables.  Only a local session without either
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.votestar.warehouse.dir"

# Settings suggested for a large cluster (tens of terabytes of extracts).
# Adaptive execution sizes shuffle partitions from runtime statistics and
# splits skewed join partitions; a high initial partition count lets it
# coalesce down rather than spill; the RocksDB state store keeps streaming
# deduplication state (one row per vote key) off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if a local session lacks one.

    A session without a SparkContext (a remote client) relies on the folder
    its server was started with, read from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="votestar-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables that jobs store."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    # The configured folder itself: Spark's active one below it is new in every session.
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return root.rstrip("/") + "/votestar-warehouse"


def input_tag(*paths: str) -> str:
    """A short, stable tag naming a set of input locations."""
    h = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return h.hexdigest()[:16]


def input_files_mark(*tables: DataFrame) -> str:
    """A mark of the files behind ``tables``; it changes when any file does."""
    files = [t.select(F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
                      .alias("file")).distinct() for t in tables]
    marks = [f.agg(F.count("file"), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first() for f in files]
    return ",".join(f"{count}:{total}" for count, total in marks)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder where ``job`` keeps its stored tables for the given inputs."""
    return f"{warehouse_dir(spark)}/{job}/{input_tag(*inputs)}"
