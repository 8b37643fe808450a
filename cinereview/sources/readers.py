"""Typed tables straight from raw delimited text files.

Each reader loads text files with per-file line numbers
(``text_files.read_text_tree``) and applies the landing-line parser, so
the rules are the same whether input arrives as files or as line tables.
Several paths, of files or folders, are read as one input. Where the last line
wins, files come in the order of their whole paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.sources import landing
from cinereview.sources.text_files import read_text_tree


def read_ratings(spark: SparkSession, *paths: str) -> DataFrame:
    """Ratings (user_id, movie_id, rating, ts) from comma-separated files; bad lines dropped."""
    return landing.parse_rating_lines(read_text_tree(spark, *paths)).select(
        "user_id", "movie_id", "rating", "ts"
    )


def read_movies(spark: SparkSession, *paths: str) -> DataFrame:
    """Movies (movie_id, title, genres); titles may hold commas; the last valid line per id wins."""
    return landing.parse_movie_lines(read_text_tree(spark, *paths)).select("movie_id", "title", "genres")


def read_users(spark: SparkSession, *paths: str) -> DataFrame:
    """Users, each attribute from the latest line that supplies it validly."""
    return landing.parse_user_lines(read_text_tree(spark, *paths))


def read_reviews(spark: SparkSession, *paths: str) -> DataFrame:
    """Review annotation rows from ';'-separated files, no quoting, empty fields null."""
    return landing.parse_review_lines(read_text_tree(spark, *paths)).select(*landing.REVIEW_FIELDS)


def read_stopwords(spark: SparkSession, *paths: str) -> DataFrame:
    """Stop-word entries: the first tab-separated field of each line, kept as written."""
    text = spark.read.option("lineSep", "\n").text(list(paths))
    return text.select(F.split(F.col("value"), "\t", -1).getItem(0).alias("stopword"))
