"""Raw landing text files: written from tables of whole files, and read as (file, line_no, line) rows.

Spark's text reader yields lines without their file position. Line numbers
are rebuilt without ever pulling a whole file into one task: every file split
is read by one task in order, so a line's number is the number of lines in
the file's earlier splits plus its position inside its own split. The
per-split line counts are a small aggregate (one row per split), and a
running sum over it gives each split's offset. Like any global numbering
this reads the files twice: once to count lines per split, once to number
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _whole_path() -> Column:
    """The whole path of a row's file, which Spark gives with unusual characters escaped."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_landing_text(spark: SparkSession, *paths: str, whole_path: bool = False) -> DataFrame:
    """Lines of the text files at ``paths`` as (file, line_no, line).

    Lines are split on '\\n' only, so a carriage return before it stays part of
    the line, as in the landing tables; ``line_no`` counts from 1 in file order.
    ``file`` is the file's base name or, with ``whole_path``, all of its path,
    which tells apart files of one name in different folders.
    """
    name = _whole_path() if whole_path else F.col("_metadata.file_name")
    return _numbered(spark.read.option("lineSep", "\n").text(list(paths)), name)


def read_text_tree(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of all text files at and below ``paths`` as (file, line_no, line), ``file`` being the whole path.

    A line ends at LF, CR or CR LF, which isn't part of it. The last line may lack
    its end, and an empty file has no lines. Files and folders whose names begin with
    '_' or '.' are left out, as everywhere in Spark.
    """
    return _numbered(spark.read.option("recursiveFileLookup", "true").text(list(paths)), _whole_path())


def write_text_files(files: DataFrame, root: str) -> None:
    """Write whole files, given by their path below ``root`` and their content, each by the task that holds its row.

    A file appears under its name once it is complete, so a repeated task does no
    harm. A path that leads out of ``root`` is an error.
    """
    uri = files.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri()
    target = root if uri.getScheme() not in (None, "file") else uri.getPath()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = fs.FileSystem.from_uri(target)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                *folders, name = path.split("/")
                if not name or not {"", ".", ".."}.isdisjoint([*folders, name]):
                    raise ValueError(f"not a path below the folder: {path}")
                folder = "/".join([top.rstrip("/"), *folders])
                system.create_dir(folder)
                with system.open_output_stream(f"{folder}/_{name}") as out:
                    out.write((content or "").encode())
                system.move(f"{folder}/_{name}", f"{folder}/{name}")
            yield batch.slice(0, 0)

    rows = files.select(F.col("path").cast("string"), F.col("content").cast("string"))
    rows.mapInArrow(write, rows.schema).write.format("noop").mode("overwrite").save()


def _numbered(text: DataFrame, file: Column) -> DataFrame:
    """(file, line_no, line) of a text scan, ``file`` being what to call a row's file."""
    raw = text.select(
        F.col("_metadata.file_path").alias("path"),
        file.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    # Row ids are consecutive within a split, since a split is read by one task.
    splits = raw.groupBy("path", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return raw.join(offsets, ["path", "block"]).select(
        "file",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )
