"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "cinereview",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass no master and size ``shuffle_partitions`` so each shuffle
    partition stays around 128-256 MB of the largest stage's input; adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (exact de-duplication keeps every distinct row) lives in
        # RocksDB on local disk, checkpointed incrementally, not in executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Only a local-mode session without one gets a fresh folder of its own
    (as in tests); on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
    root = tempfile.mkdtemp(prefix="cinereview-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def state_dir(spark: SparkSession, job: str) -> str:
    """Folder of what a job remembers between runs: ledgers, snapshots, stream progress.

    It lies under ``spark.cinereview.state.dir``, so that the next run goes on
    where this one stops. Without that setting every run starts afresh.
    """
    root = spark.conf.get("spark.cinereview.state.dir", None)
    return os.path.join(root, job) if root else work_dir(spark, job)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run's written tables, under the shared root."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
