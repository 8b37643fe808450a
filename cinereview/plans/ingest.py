"""Loading landing files into the typed tables, each file exactly once.

Two table shapes are maintained:

* **Dimensions** (movies, users) are merged from their landing lines and
  replaced by a new snapshot (``sources.snapshots``). The merge is a pure
  function of the stored table and the lines, so re-running it after a stop
  changes nothing.
* **Facts** (ratings, reviews) are appended in batches. A run loads only the
  landing files missing from the ledger: it writes their rows, then their
  rejected lines, then the batch's part of the ledger. Readers see a batch
  once its ledger part is complete, so a batch appears as a whole, and what a
  stopped run leaves is never read. The rows a table had before stay where
  they are: each run writes its new rows only. One run at a time may append
  to a table.
* **Running per-movie sums** keep (sum, count) per movie together with the
  list of folded files in one snapshot, so state and ledger commit together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.operators.aggregate import sum_and_count
from cinereview.operators.joins import attach_title
from cinereview.sources import landing, snapshots


# --------------------------------------------------------------------------- dimension merges


def upsert_movies(movies: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Movies after merging the landing lines: a parsed line replaces title and genres.

    Ids only in the lines are added; movies not in the lines keep their row.
    """
    parsed = landing.parse_movie_lines(movie_lines).select("movie_id", "title", "genres")
    kept = movies.select("movie_id", "title", "genres").join(parsed.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(parsed)


def upsert_users(users: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Users after an attribute-wise merge: every attribute the lines supply replaces the stored one."""
    attrs = landing.USER_ATTRIBUTES
    parsed = landing.parse_user_lines(user_lines)
    p = parsed.select("user_id", *[F.col(a).alias(f"_new_{a}") for a in attrs])
    merged = users.select("user_id", *attrs).join(p, "user_id", "full_outer")
    return merged.select("user_id", *[F.coalesce(F.col(f"_new_{a}"), F.col(a)).alias(a) for a in attrs])


def merge_into_snapshot(
    spark: SparkSession, root: str, lines: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> int:
    """Merge landing lines into the table at ``root`` and commit the result as a new snapshot."""
    return snapshots.commit(merge(snapshots.read_current(spark, root), lines), root)


# --------------------------------------------------------------------------- fact appends


RATING_SCHEMA = "user_id long, movie_id long, rating double, ts long"
REVIEW_SCHEMA = "id string, review string, category string, aspect string, sentiment string"
QUARANTINE_SCHEMA = "file string, line_no long, line string, reason string"
LEDGER_SCHEMA = "file string, lines long, rejected long"


def _read_batches(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """One part (data, quarantine or ledger) of every batch whose ledger is complete."""
    paths = [snapshots.version_path(f"{root}/{part}", n) for n, done in snapshots.versions(spark, f"{root}/ledger") if done]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded landing file with its number of lines, and of rejected ones."""
    return _read_batches(spark, root, "ledger", LEDGER_SCHEMA)


def read_loaded(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of every loaded landing file."""
    return _read_batches(spark, root, "data", schema)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines of every loaded landing file."""
    return _read_batches(spark, root, "quarantine", QUARANTINE_SCHEMA)


def ingest_files(
    spark: SparkSession, root: str, lines: DataFrame, classify: Callable[[DataFrame], DataFrame], schema: str
) -> DataFrame:
    """Load every landing file not yet in the ledger as one batch; return the whole ledger.

    ``classify`` adds the parsed columns of ``schema`` and a rejection ``reason`` to each line.
    """
    fresh = lines.join(read_ledger(spark, root), "file", "left_anti")
    classified = classify(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not classified.isEmpty():
            good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
            counts = classified.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"))
            # A stopped run may have taken a number without completing its ledger.
            batch = 1 + max((n for part in ("data", "ledger") for n, _ in snapshots.versions(spark, f"{root}/{part}")), default=0)
            for part, rows, columns in (("data", classified.where(good), schema), ("quarantine", classified.where(bad), QUARANTINE_SCHEMA), ("ledger", counts, LEDGER_SCHEMA)):
                names = [column.split()[0] for column in columns.split(", ")]
                # Rebalanced, a batch has files of a good size, however many tasks parsed it.
                rows.select(*names).hint("rebalance").write.parquet(snapshots.version_path(f"{root}/{part}", batch))
    finally:
        classified.unpersist()
    return read_ledger(spark, root)


def ingest_rating_files(spark: SparkSession, root: str, rating_lines: DataFrame) -> DataFrame:
    """Append parsed rating landing files to the table at ``root``, each file once."""
    return ingest_files(spark, root, rating_lines, landing.classify_rating_lines, RATING_SCHEMA)


def ingest_review_files(spark: SparkSession, root: str, review_lines: DataFrame) -> DataFrame:
    """Append parsed review landing files to the table at ``root``, each file once."""
    return ingest_files(spark, root, review_lines, landing.classify_review_lines, REVIEW_SCHEMA)


# --------------------------------------------------------------------------- running per-movie sums

STATE_COLUMNS = ("kind", "movie_id", "rating_sum", "total_ratings", "file")


def initial_rating_state(ratings: DataFrame) -> DataFrame:
    """Per-movie (sum, count) over existing ratings, in the state layout."""
    per_movie = sum_and_count(ratings, "movie_id")
    return per_movie.select(
        F.lit("movie").alias("kind"), "movie_id", F.col("sum").alias("rating_sum"),
        F.col("count").alias("total_ratings"), F.lit(None).cast("string").alias("file"),
    )


def fold_rating_files(state: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """The state after folding in every rating file not yet recorded in it.

    New files are parsed, reduced to (sum, count) per movie, and added to the
    stored sums with a full outer join; their names join the folded-file list.
    """
    folded = state.where(F.col("kind") == "file").select("file")
    fresh = rating_lines.join(folded, "file", "left_anti")
    delta = sum_and_count(landing.parse_rating_lines(fresh), "movie_id")
    movies = state.where(F.col("kind") == "movie").select("movie_id", "rating_sum", "total_ratings")
    merged = movies.join(delta, "movie_id", "full_outer").select(
        F.lit("movie").alias("kind"),
        "movie_id",
        (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("sum", F.lit(0.0))).alias("rating_sum"),
        (F.coalesce("total_ratings", F.lit(0)) + F.coalesce("count", F.lit(0))).cast("bigint").alias("total_ratings"),
        F.lit(None).cast("string").alias("file"),
    )
    files = folded.unionByName(fresh.select("file")).distinct().select(
        F.lit("file").alias("kind"), F.lit(None).cast("bigint").alias("movie_id"),
        F.lit(None).cast("double").alias("rating_sum"), F.lit(None).cast("bigint").alias("total_ratings"), "file",
    )
    return merged.unionByName(files)


def rating_state_stats(state: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie mean, count and sum from the state, with titles."""
    per_movie = state.where(F.col("kind") == "movie").select(
        "movie_id", (F.col("rating_sum") / F.col("total_ratings")).alias("avg_rating"), "total_ratings", "rating_sum"
    )
    return attach_title(per_movie, movies).select("movie_id", "title", "avg_rating", "total_ratings", "rating_sum")


def fold_into_snapshot(spark: SparkSession, root: str, rating_lines: DataFrame) -> int:
    """Fold new rating files into the stored state and commit it as a new snapshot."""
    return snapshots.commit(fold_rating_files(snapshots.read_current(spark, root), rating_lines), root)


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements of the tables after ingest, over the typed and landing
# tables of the same names.

UPSERT_MOVIES_SQL = f"""
WITH p AS ({landing.PARSE_MOVIE_LINES_SQL})
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM p)
UNION ALL SELECT movie_id, title, genres FROM p
"""

UPSERT_USERS_SQL = f"""
WITH p AS ({landing.PARSE_USER_LINES_SQL})
SELECT coalesce(p.user_id, u.user_id) AS user_id,
       coalesce(p.gender, u.gender) AS gender, coalesce(p.age, u.age) AS age,
       coalesce(p.occupation, u.occupation) AS occupation, coalesce(p.zip_code, u.zip_code) AS zip_code
FROM users u FULL OUTER JOIN p ON u.user_id = p.user_id
"""

INGEST_RATING_FILES_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM ratings
UNION ALL SELECT user_id, movie_id, rating, ts FROM ({landing.PARSE_RATING_LINES_SQL})
"""

INGEST_REVIEW_FILES_SQL = f"""
SELECT id, review, category, aspect, sentiment FROM reviews
UNION ALL SELECT id, review, category, aspect, sentiment FROM ({landing.PARSE_REVIEW_LINES_SQL})
"""

INCREMENTAL_MOVIE_RATING_STATS_SQL = f"""
WITH r AS ({INGEST_RATING_FILES_SQL})
SELECT s.movie_id,
       CASE WHEN m.movie_id IS NULL THEN 'UnknownMovie(' || CAST(s.movie_id AS VARCHAR) || ')'
            ELSE m.title END AS title,
       s.avg_rating, s.total_ratings, s.rating_sum
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS total_ratings, sum(rating) AS rating_sum
      FROM r GROUP BY movie_id) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
"""
