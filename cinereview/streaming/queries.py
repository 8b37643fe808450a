"""Structured Streaming versions of the rating and review jobs.

Each ``*_stream`` function turns a streaming input into a streaming result
plan; each ``run_*`` function runs that plan to the end of the available input
with a checkpoint under ``root`` (re-running resumes after the last committed
batch) and returns the current result as a batch DataFrame read back from the
sink. Aggregates keep their running state in Spark's state store and publish
changed rows per batch; dimension lookups (titles, stop words) are static and
applied outside the state.

State size: per-movie and per-(movie, day) aggregates hold one entry per key;
exact de-duplication holds every distinct row it has seen, which is why
``session.build_session`` selects the RocksDB state store (state on local
disk, checkpointed incrementally) rather than executor heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.operators.joins import attach_title
from cinereview.plans import ratings as _ratings
from cinereview.plans import reviews as _reviews
from cinereview.plans.reviews import review_tokens
from cinereview.sources import landing
from cinereview.streaming.sinks import batch_writer, latest_per_key, read_batches, run_to_end

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
SECONDS_PER_DAY = 86400


def _paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "checkpoint"), os.path.join(root, "changes")


def utc_day(ts: str = "ts"):
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / SECONDS_PER_DAY).cast("int"))


# --------------------------------------------------------------------------- per-movie statistics


def movie_rating_stats_stream(ratings: DataFrame) -> DataFrame:
    """Running mean and count per movie; every row counts, late or repeated."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("total_ratings")
    )


def run_movie_rating_stats(spark: SparkSession, ratings: DataFrame, movies: DataFrame, root: str, waiting_rows: int = 0) -> DataFrame:
    """Maintain per-movie statistics from the rating stream; return the current rows with titles."""
    checkpoint, changes = _paths(root)
    plan = movie_rating_stats_stream(ratings)
    run_to_end(plan, checkpoint, batch_writer(changes), waiting_rows=waiting_rows)
    latest = latest_per_key(read_batches(spark, changes, plan), ["movie_id"], ["avg_rating", "total_ratings"])
    return attach_title(latest, movies).select("movie_id", "title", "avg_rating", "total_ratings")


def daily_movie_ratings_stream(ratings: DataFrame) -> DataFrame:
    """Running count and mean per (movie, UTC day of ts); rows with null ts are left out."""
    return (
        ratings.where(F.col("ts").isNotNull())
        .groupBy("movie_id", utc_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    )


def run_daily_movie_ratings(spark: SparkSession, ratings: DataFrame, root: str, waiting_rows: int = 0) -> DataFrame:
    """Maintain per-movie daily counts and means, late rows included; return the current rows."""
    checkpoint, changes = _paths(root)
    plan = daily_movie_ratings_stream(ratings)
    run_to_end(plan, checkpoint, batch_writer(changes), waiting_rows=waiting_rows)
    return latest_per_key(read_batches(spark, changes, plan), ["movie_id", "day"], ["total_ratings", "avg_rating"])


def daily_ratings_watermarked_stream(ratings: DataFrame, delay: str = "2 days") -> DataFrame:
    """Per-movie daily counts that drop ratings more than ``delay`` behind the latest seen time.

    The watermark trails the greatest rating time seen by ``delay``; a day
    window is finalised and its state dropped once the watermark passes its
    end, and rows for finalised windows are ignored.
    """
    timed = (
        ratings.where(F.col("ts").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("ts"))
        .withWatermark("event_time", delay)
    )
    w = F.window("event_time", "1 day")
    return timed.groupBy(w.alias("w"), "movie_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating")
    ).select(
        "movie_id",
        F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / SECONDS_PER_DAY).cast("int")).alias("day"),
        "total_ratings",
        "avg_rating",
    )


def run_daily_ratings_watermarked(
    spark: SparkSession, ratings: DataFrame, root: str, delay: str = "2 days", waiting_rows: int = 0
) -> DataFrame:
    """Maintain watermarked daily per-movie counts; return the current rows."""
    checkpoint, changes = _paths(root)
    plan = daily_ratings_watermarked_stream(ratings, delay)
    run_to_end(plan, checkpoint, batch_writer(changes), waiting_rows=waiting_rows)
    return latest_per_key(read_batches(spark, changes, plan), ["movie_id", "day"], ["total_ratings", "avg_rating"])


# --------------------------------------------------------------------------- de-duplication and ingest


def rating_dedup_stream(ratings: DataFrame) -> DataFrame:
    """The rating stream with exact repeats removed (all four values equal, nulls equal)."""
    return ratings.select(*RATING_COLUMNS).dropDuplicates(list(RATING_COLUMNS))


def run_rating_dedup(spark: SparkSession, ratings: DataFrame, root: str, waiting_rows: int = 0) -> DataFrame:
    """Append each distinct rating row once to the sink; return everything appended so far."""
    checkpoint, out = _paths(root)
    plan = rating_dedup_stream(ratings)
    run_to_end(plan, checkpoint, batch_writer(out), output_mode="append", waiting_rows=waiting_rows)
    return read_batches(spark, out, plan).select(*RATING_COLUMNS)


def run_rating_line_ingest(spark: SparkSession, rating_lines: DataFrame, root: str) -> DataFrame:
    """Parse rating landing lines as they arrive: typed rows to the ratings sink, bad lines to quarantine.

    Returns the typed rows (file, line_no, user_id, movie_id, rating, ts)
    appended so far; the quarantine sits next to them under ``root``.
    """
    checkpoint = os.path.join(root, "checkpoint")
    good = os.path.join(root, "ratings")
    bad = os.path.join(root, "quarantine")
    classified = landing.classify_rating_lines(rating_lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select("file", "line_no", *RATING_COLUMNS).write.mode(
                "overwrite"
            ).parquet(os.path.join(good, f"batch_id={batch_id}"))
            batch.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason").write.mode(
                "overwrite"
            ).parquet(os.path.join(bad, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    run_to_end(classified, checkpoint, sink, output_mode="append")
    like = classified.select("file", "line_no", *RATING_COLUMNS)
    return read_batches(spark, good, like).select("file", "line_no", *RATING_COLUMNS)


def read_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines quarantined by ``run_rating_line_ingest``."""
    return spark.read.parquet(os.path.join(root, "quarantine")).select("file", "line_no", "line", "reason")


# --------------------------------------------------------------------------- reviews


def word_count_stream(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Running occurrences per kept word (rows with a null id count 0)."""
    return review_tokens(reviews, stopwords).groupBy("word").agg(F.count("id").alias("freq"))


def run_frequent_words(
    spark: SparkSession, reviews: DataFrame, stopwords: DataFrame, root: str, threshold: int = 500, waiting_rows: int = 0
) -> DataFrame:
    """Maintain word counts over the review stream; return words above ``threshold``, most frequent first."""
    checkpoint, changes = _paths(root)
    plan = word_count_stream(reviews, stopwords)
    run_to_end(plan, checkpoint, batch_writer(changes), waiting_rows=waiting_rows)
    latest = latest_per_key(read_batches(spark, changes, plan), ["word"], ["freq"])
    return latest.where(F.col("freq") > threshold).orderBy(F.desc("freq"), F.asc("word"))


def reviews_per_aspect_stream(reviews: DataFrame) -> DataFrame:
    """Running distinct non-null review ids per aspect.

    Streaming aggregates cannot count distinct values, so (aspect, id) pairs
    are de-duplicated in state first and then counted; a null id is kept once
    per aspect and counts 0, so an aspect seen only with null ids shows 0.
    """
    return (
        reviews.select("aspect", "id")
        .dropDuplicates(["aspect", "id"])
        .groupBy("aspect")
        .agg(F.count("id").alias("num_reviews"))
    )


def run_reviews_per_aspect(spark: SparkSession, reviews: DataFrame, root: str, waiting_rows: int = 0) -> DataFrame:
    """Maintain distinct review counts per aspect; return the current rows, most first."""
    checkpoint, changes = _paths(root)
    plan = reviews_per_aspect_stream(reviews)
    run_to_end(plan, checkpoint, batch_writer(changes), waiting_rows=waiting_rows)
    latest = latest_per_key(read_batches(spark, changes, plan), ["aspect"], ["num_reviews"])
    return latest.orderBy(F.desc("num_reviews"), F.asc_nulls_last("aspect"))


# --------------------------------------------------------------------------- oracle SQL
# Once the whole input has arrived, each stream's result equals a batch
# statement; these DuckDB statements state it over tables of the same names.

STREAMING_MOVIE_RATING_STATS_SQL = _ratings.MOVIE_RATING_STATS_SQL

STREAMING_DAILY_MOVIE_RATINGS_SQL = """
SELECT movie_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
       count(*) AS total_ratings, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAMING_RATING_DEDUP_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"

STREAMING_FREQUENT_WORDS_SQL = _reviews.FREQUENT_WORDS_SQL

STREAMING_REVIEWS_PER_ASPECT_SQL = _reviews.REVIEWS_PER_ASPECT_SQL

STREAMING_RATING_LINE_INGEST_SQL = landing.PARSE_RATING_LINES_SQL
