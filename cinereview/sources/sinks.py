"""Text sinks: one formatted line per result row, in a stated order.

Outputs follow Spark's default save mode: writing to a folder that already
exists fails instead of overwriting. A sorted write range-partitions the rows,
so part files are numbered in sort order and reading them in name order gives
the requested order, without funnelling the output through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def delimited_line(cols: Sequence[str], sep: str = ";") -> Column:
    """Fields joined by ``sep``, a null written as an empty field, no quoting."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_lines(df: DataFrame, path: str, order: Sequence[Column] | None = None, line: str = "line") -> None:
    """Write the ``line`` column as a text folder; fail if ``path`` exists."""
    out = df.orderBy(*order) if order else df
    out.select(line).write.mode("errorifexists").text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own file system, be it local or not."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (recursively); a missing path is fine."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def write_delimited(
    df: DataFrame, path: str, cols: Sequence[str], sep: str = ";", order: Sequence[Column] | None = None
) -> None:
    """Write ``cols`` as ``sep``-joined lines with no header or quoting; null is an empty field."""
    write_lines(df.select(*cols, delimited_line(cols, sep).alias("line")), path, order)
