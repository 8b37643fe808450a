"""Whole jobs over raw text files: load a tree of them, or write one report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.operators.staging import staged
from cinereview.plans.reports import MOVIE_RATING_REPORT_SQL, REPORTS, Parsed, write_report
from cinereview.sources import landing
from cinereview.sources.readers import read_stopwords
from cinereview.sources.sinks import path_exists
from cinereview.sources.text_files import read_landing_text, read_text_tree

#: First folder of a landing file's path -> how its lines are judged, and parsed.
SOURCES = {
    "ratings": (landing.classify_rating_lines, landing.parse_rating_lines),
    "movies": (landing.classify_movie_lines, landing.parse_movie_lines),
    "users": (landing.classify_user_lines, landing.parse_user_lines),
    "reviews": (landing.classify_review_lines, landing.parse_review_lines),
}


def read_landing_tree(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files below ``root`` as (source, file, line_no, line).

    ``source`` is a file's first folder, one of ``SOURCES``; other files are left out.
    ``file`` is its path below ``root``.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath() + "/"
    folders = [f"{root}/{source}" for source in SOURCES if path_exists(spark, f"{root}/{source}")]
    if not folders:
        return spark.createDataFrame([], "source string, file string, line_no long, line string")
    below = F.substring("file", F.locate(top, F.col("file")) + len(top), F.length("file"))
    lines = read_text_tree(spark, *folders).withColumn("file", below)
    return lines.select(F.substring_index("file", "/", 1).alias("source"), "file", "line_no", "line")


def ingest_text_tree(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the landing files below ``root`` into tables below ``out``, and return what became of each line.

    Writes the typed tables ``ratings``, ``movies``, ``users`` and ``reviews``; ``lines``
    with every line's path, number, text and, if it was rejected, the reason; and
    ``quarantine`` with the rejected ones. Fails if a table exists.
    """
    lines = staged(read_landing_tree(spark, root))
    judged = []
    for source, (classify, parse) in SOURCES.items():
        own = lines.where(F.col("source") == source).drop("source")
        parse(own).withColumnRenamed("file", "path").write.parquet(f"{out}/{source}")
        judged.append(classify(own).select(F.col("file").alias("path"), "line_no", "line", "reason"))
    reduce(DataFrame.unionByName, judged).write.parquet(f"{out}/lines")
    accounted = spark.read.parquet(f"{out}/lines")
    accounted.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return accounted


def text_file_report(spark: SparkSession, name: str, inputs: Mapping[str, Sequence[str]], out: str) -> DataFrame:
    """Write one report from raw text files into a new folder, and return its lines with their position.

    ``inputs`` gives the paths, of files or folders, for each landing table in the
    report's ``inputs``, and for no other. Output goes to ``out/<name>``, with one
    folder per output for reports that have several; an existing one is an error and stays
    as it was. ``position`` counts from 1 over all outputs in written order.
    """
    needed = set(REPORTS[name].inputs)
    if set(inputs) != needed:
        raise ValueError(f"{name} needs the paths of {', '.join(sorted(needed))}")
    read = {table: (read_stopwords if table == "stopwords" else read_text_tree)(spark, *paths) for table, paths in inputs.items()}
    targets = write_report(spark, name, Parsed.from_landing(**read), out)
    written = reduce(DataFrame.unionByName, [read_landing_text(spark, path).withColumn("output", F.lit(i)) for i, path in enumerate(targets.values())])
    # Part files are numbered in written order; there is one row for each here.
    before = Window.orderBy("output", "file").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("output", "file").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("output", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return written.join(starts, ["output", "file"]).select((F.col("before") + F.col("line_no")).alias("position"), "line").orderBy("position")


# DuckDB statements over the table landing_files (path, content). The landing SQL
# reads the lines of each source from a table of its own.
LINE_TABLES_SQL = """
WITH cut AS (
    SELECT path AS file, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM landing_files WHERE content <> ''
), numbered AS (
    SELECT file, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line, len(parts) AS n FROM cut
), every_line AS (
    SELECT file, line_no, line FROM numbered WHERE line_no < n OR line <> ''
), rating_lines AS (FROM every_line WHERE file LIKE 'ratings/%'), movie_lines AS (FROM every_line WHERE file LIKE 'movies/%'),
user_lines AS (FROM every_line WHERE file LIKE 'users/%'), review_lines AS (FROM every_line WHERE file LIKE 'reviews/%')
"""

LANDING_TEXT_INGEST_SQL = f"""{LINE_TABLES_SQL}
SELECT l.file AS path, l.line_no, l.line, r.reason
FROM every_line l LEFT JOIN ({landing.REJECTED_LINES_SQL}) r ON l.file = r.file AND l.line_no = r.line_no
WHERE split_part(l.file, '/', 1) IN ('ratings', 'movies', 'users', 'reviews')
"""

TEXT_FILE_REPORT_SQL = f"""{LINE_TABLES_SQL}
SELECT row_number() OVER (ORDER BY movie_id) AS position, line FROM ({MOVIE_RATING_REPORT_SQL})
"""
