"""Tables replaced in place by writing whole new snapshots.

A table is a folder of numbered snapshot folders (``version=000001`` ...).
A merge reads the newest committed snapshot and writes the next one; Spark's
job commit writes ``_SUCCESS`` last, so a snapshot is either complete and
visible or ignored. A job stopped half-way leaves an uncommitted folder that
readers skip and the next run steps over, so re-running is always safe, and
reading and writing never touch the same folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, committed) for every snapshot folder under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and m:
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(committed)))
    return sorted(out)


def version_path(root: str, n: int) -> str:
    """Folder of one snapshot."""
    return f"{root.rstrip('/')}/version={n:06d}"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed snapshot number, or None for an empty table."""
    done = [n for n, ok in versions(spark, root) if ok]
    return done[-1] if done else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot."""
    n = current_version(spark, root)
    if n is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(version_path(root, n))


def commit(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next snapshot and return its number."""
    spark = df.sparkSession
    taken = [n for n, _ in versions(spark, root)]
    n = (taken[-1] if taken else 0) + 1
    df.write.mode("errorifexists").parquet(version_path(root, n))
    return n


def start(df: DataFrame, root: str) -> None:
    """Write ``df`` as a table's first snapshot; a table that has one stays as it is."""
    if current_version(df.sparkSession, root) is None:
        commit(df, root)
