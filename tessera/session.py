"""Spark session settings and the shared output location."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins at run time: a join side is
# broadcast only when its measured shuffle output is under the threshold,
# otherwise the join stays sort-merge and skewed partitions are split.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reply bodies may repeat a key inside a mark; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams remember every reply id they have seen; that state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Gateway calls must not be duplicated by speculative task copies.
    "spark.speculation": "false",
}


def build_session(master: str = "local[*]", app: str = "tessera", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (idempotent)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys", "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, JOB_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Jobs that write tables need it; it must be a shared file system
    path on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a checkpoint directory for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def location_tag(*locations: str) -> str:
    """A short name for data folders: the same from any working directory, for local paths and URIs."""
    whole = [place if ":" in place else os.path.abspath(place) for place in locations]
    return hashlib.sha1("\n".join(whole).encode()).hexdigest()[:12]


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.tessera.warehouse`` or a folder under the checkpoint root."""
    explicit = spark.conf.get("spark.tessera.warehouse", None)
    if explicit:
        return explicit
    return os.path.join(checkpoint_root(spark), "tessera-warehouse")
