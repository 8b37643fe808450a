"""Each rater's ratings grouped into visits while they arrive.

Spark's own session windows drop a window once the watermark has passed it. Here every
row counts however late: each batch's visits are kept, and a later batch's can lie
between two of them and join them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.streaming.sinks import batch_writer, read_batches, run_to_end

GAP_SECONDS = 86_400


def rating_visits(ratings: DataFrame) -> DataFrame:
    """Every rating as a visit of its own: user_id, first_ts, last_ts, ratings and the movies rated."""
    known = ratings.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.select(
        "user_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), F.lit(1).cast("long").alias("ratings"), F.array("movie_id").alias("movies")
    )


def joined_visits(visits: DataFrame, gap: int) -> DataFrame:
    """The visits with those of a rater that are less than ``gap`` seconds apart made one."""
    by_time = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("first_ts") - F.max("last_ts").over(before) >= gap, F.lit(True)).cast("long")
    numbered = visits.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("ratings").alias("ratings"),
        F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies"),
    ).drop("visit")


def run_rater_visits(spark: SparkSession, ratings: DataFrame, root: str, gap: int = GAP_SECONDS, waiting_rows: int = 0) -> DataFrame:
    """Keep the visits of all raters up to date from the rating stream; one row per rater and visit.

    A rating ``gap`` seconds or more after the rater's previous one begins a visit. Rows
    without user_id or time are left out. A checkpoint belongs to one ``gap``.
    """
    found = os.path.join(root, "visits")
    write, plan = batch_writer(found), rating_visits(ratings)
    run_to_end(plan, os.path.join(root, "checkpoint"), lambda batch, batch_id: write(joined_visits(batch, gap), batch_id), "append", waiting_rows=waiting_rows)
    visits = joined_visits(read_batches(spark, found, plan), gap)
    return visits.withColumn("movies", F.size("movies").cast("long"))


STREAMING_RATER_VISITS_SQL = f"""
WITH known AS (SELECT user_id, movie_id, ts FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL),
begun AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= {GAP_SECONDS}, true) AS begins FROM known),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM begun)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, visit
"""
