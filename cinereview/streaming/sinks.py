"""Replay-safe streaming sinks built on ``foreachBatch``.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite,
so a batch replayed after a failure replaces its earlier attempt instead of
adding rows twice; with the query's checkpoint this gives exactly-once
results. An updating aggregate publishes only the rows that changed in each
batch; its current result is the latest row per key across batches, computed
by a grouped ``max_by`` rather than by collecting anything to the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"
#: Rows that a task takes at most when a stream begins with a large table.
ROWS_PER_PARTITION = 2_000_000
#: What a task reads of large files at once. Ratings take a few bytes each, and a task may hold a group for every one.
BYTES_PER_TASK = "16m"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch to ``<folder>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH_ID}={batch_id}"))

    return write


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    query_name: str | None = None,
    state_partitions: int | None = None,
    waiting_rows: int = 0,
) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop.

    Re-running with the same checkpoint resumes after the last committed batch.
    ``state_partitions`` is the number of state-store partitions of stateful
    operators, which the checkpoint fixes at the query's first start. It comes
    from ``spark.cinereview.state.partitions`` by default; set that on a cluster
    that grows and shrinks, as the fallback is the parallelism of the moment, or
    more if ``waiting_rows``, the rows there already, would overload a task.
    State is kept in RocksDB, outside the executors' heap. The session's own
    settings are left unchanged.
    """
    spark = stream.sparkSession
    enough = max(spark.sparkContext.defaultParallelism, -(-waiting_rows // ROWS_PER_PARTITION))
    parts = state_partitions or spark.conf.get("spark.cinereview.state.partitions", None) or enough
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    settings = {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
        # Counting the keys costs a lookup for every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    # The query copies the session's settings when it starts, but how files are cut follows the session itself.
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return query


def read_batches(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Every row written by a batch sink (empty with ``like``'s columns when none was)."""
    if not _exists(spark, folder):
        return spark.createDataFrame([], like.schema).withColumn(BATCH_ID, F.lit(0).cast("int"))
    return spark.read.parquet(folder)


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The most recently published row of every key (nulls form their own key).

    A batch has a key once at most, so rows are dealt out by key before they are
    grouped: grouping them where they are read would save little and hold them all.
    """
    # Batch ids come from folder names; compare them as numbers, never as text.
    w = F.max_by(F.struct(*values), F.col(BATCH_ID).cast("long")).alias("_latest")
    return changes.repartition(*keys).groupBy(*keys).agg(w).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def _exists(spark: SparkSession, path: str) -> bool:
    from cinereview.sources.sinks import path_exists

    return path_exists(spark, path)
