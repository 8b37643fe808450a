"""Streaming reads of tables that grow by new Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinereview.sources.sinks import is_folder


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the table ``<base_dir>/<name>.parquet``.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as one file is picked out of its folder by name. The schema
    is taken from the current files, so the stream never infers it per batch.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def waiting_rows(spark: SparkSession, base_dir: str, name: str) -> int:
    """Rows that a stream over the table finds at its start; only file footers are read."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet")).count()


def stream_folder(spark: SparkSession, folder: str, like: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``folder``, with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
