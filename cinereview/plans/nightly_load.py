"""Loading all landing tables in one step that readers see as a whole.

A store is a folder with the parts of each stored table and a list of releases. A
release names the parts that make up every table. Its own write is the
only commit: before it, readers see all tables as they were, after it, all as
they are now. What a stopped run has written is in no release, so it is never read,
and the next run starts from the same release again.

Movies and users are written anew where lines change them; ratings and reviews
gain a part per run. Which landing files are loaded, and their rejected lines, are
tables of the store as well. One run at a time may load into a store.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.plans import ingest
from cinereview.sources import landing, snapshots

#: Stored table -> its landing table's source name and how its lines are judged.
SOURCES = {
    "movies": ("movie", landing.classify_movie_lines),
    "users": ("user", landing.classify_user_lines),
    "ratings": ("rating", landing.classify_rating_lines),
    "reviews": ("review", landing.classify_review_lines),
}
MERGES = {"movies": ingest.upsert_movies, "users": ingest.upsert_users}
SUMMARY = "table_name string, rows_before long, added long, changed long, rows_after long"
RELEASE = "table_name string, parts array<long>, rows long"
FILES = "source string, file string, lines long, rejected long"
REJECTED = "source string, file string, line_no long, line string, reason string"


def _release(spark: SparkSession, root: str) -> dict[str, tuple[list[int], int]]:
    """Parts and number of rows of each table in the newest release: six rows."""
    rows = snapshots.read_current(spark, f"{root}/releases").collect()
    return {r.table_name: (list(r.parts), r.rows) for r in rows}


def _read(spark: SparkSession, root: str, name: str, parts: list[int]) -> DataFrame:
    return spark.read.parquet(*[snapshots.version_path(f"{root}/{name}", n) for n in parts])


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest release: movies, users, ratings, reviews, loaded_files or rejected_lines."""
    return _read(spark, root, name, _release(spark, root)[name][0])


def _publish(spark: SparkSession, root: str, tables: Mapping[str, tuple[list[int], int]]) -> None:
    rows = [(name, parts, rows) for name, (parts, rows) in tables.items()]
    snapshots.commit(spark.createDataFrame(rows, RELEASE).coalesce(1), f"{root}/releases")


def start_store(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Make a store at ``root`` from the four tables as they are; a store that has a release stays as it is."""
    if snapshots.current_version(spark, f"{root}/releases") is None:
        empty = {"loaded_files": spark.createDataFrame([], FILES), "rejected_lines": spark.createDataFrame([], REJECTED)}
        first = {}
        for name, table in {**tables, **empty}.items():
            part = snapshots.commit(table, f"{root}/{name}")
            first[name] = ([part], _read(spark, root, name, [part]).count())
        _publish(spark, root, first)


def _differing(old: DataFrame, new: DataFrame, key: str) -> int:
    """Rows of ``old`` whose key has other values in ``new``, null being equal to null."""
    columns = [c for c in old.columns if c != key]
    renamed = new.select(key, F.struct(*columns).alias("_new"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in columns])
    return old.join(renamed, key).where(~same).count()


def nightly_load(spark: SparkSession, root: str, lines: Mapping[str, DataFrame]) -> DataFrame:
    """Load the landing lines of movies, users, ratings and reviews into the store; what changed, one row per table.

    ``lines`` maps each stored table to its landing lines (file, line_no, line). Only files
    not loaded before count, so running again adds and changes nothing, and no
    release is written if there is no new file.
    """
    before = _release(spark, root)
    after = dict(before)
    loaded = _read(spark, root, "loaded_files", before["loaded_files"][0])
    judged, summary = {}, []
    try:
        for name, (source, classify) in SOURCES.items():
            known = loaded.where(F.col("source") == source).select("file")
            judged[name] = classify(lines[name].join(known, "file", "left_anti")).persist(StorageLevel.MEMORY_AND_DISK)
        every = reduce(DataFrame.unionByName, [rows.select(F.lit(SOURCES[name][0]).alias("source"), "file", "line_no", "line", "reason") for name, rows in judged.items()])
        files = every.groupBy("source", "file").agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"))
        fresh = files.count()
        for name, rows in judged.items():
            parts, count = before[name]
            added = changed = 0
            if fresh and not rows.isEmpty():
                if name in MERGES:
                    stored = _read(spark, root, name, parts)
                    part = snapshots.commit(MERGES[name](stored, rows.select("file", "line_no", "line")), f"{root}/{name}")
                    merged = _read(spark, root, name, [part])
                    added, changed = merged.count() - count, _differing(stored, merged, stored.columns[0])
                    after[name] = ([part], count + added)
                else:
                    schema = _read(spark, root, name, parts).columns
                    part = snapshots.commit(rows.where(F.col("reason").isNull()).select(*schema).hint("rebalance"), f"{root}/{name}")
                    added = _read(spark, root, name, [part]).count()
                    after[name] = ([*parts, part], count + added)
            summary.append((name, count, added, changed, count + added))
        if fresh:
            for name, rows in (("loaded_files", files), ("rejected_lines", every.where(F.col("reason").isNotNull()))):
                parts, count = before[name]
                part = snapshots.commit(rows.hint("rebalance"), f"{root}/{name}")
                after[name] = ([*parts, part], count + _read(spark, root, name, [part]).count())
            _publish(spark, root, after)
    finally:
        for rows in judged.values():
            rows.unpersist()
    return spark.createDataFrame(summary, SUMMARY)


def _dimension_sql(name: str, key: str, upsert: str, columns: str) -> str:
    same = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in columns.split())
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
       count(*) FILTER (WHERE o.{key} IS NULL) AS added, count(*) FILTER (WHERE o.{key} IS NOT NULL AND NOT ({same})) AS changed,
       count(*) AS rows_after
FROM ({upsert}) n LEFT JOIN {name} o ON n.{key} = o.{key}
"""


def _fact_sql(name: str, parsed: str) -> str:
    return f"""
SELECT '{name}', old, added, 0, old + added FROM (SELECT (SELECT count(*) FROM {name}) AS old, (SELECT count(*) FROM ({parsed})) AS added)
"""


NIGHTLY_LOAD_RUN_SQL = "UNION ALL".join([
    _dimension_sql("movies", "movie_id", ingest.UPSERT_MOVIES_SQL, "title genres"),
    _dimension_sql("users", "user_id", ingest.UPSERT_USERS_SQL, "gender age occupation zip_code"),
    _fact_sql("ratings", landing.PARSE_RATING_LINES_SQL),
    _fact_sql("reviews", landing.PARSE_REVIEW_LINES_SQL),
])
