"""Loading the typed tables and raw landing-line tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The typed tables and the landing tables (one row per raw text line).
RATINGS = "ratings"
MOVIES = "movies"
USERS = "users"
REVIEWS = "reviews"
STOPWORDS = "stopwords"
RATING_LINES = "rating_lines"
MOVIE_LINES = "movie_lines"
USER_LINES = "user_lines"
REVIEW_LINES = "review_lines"

ALL_TABLES = (
    RATINGS,
    MOVIES,
    USERS,
    REVIEWS,
    STOPWORDS,
    RATING_LINES,
    MOVIE_LINES,
    USER_LINES,
    REVIEW_LINES,
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy accessors for the tables in one folder; nothing is read until used."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table(RATINGS)

    @property
    def movies(self) -> DataFrame:
        return self.table(MOVIES)

    @property
    def users(self) -> DataFrame:
        return self.table(USERS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS)

    @property
    def stopwords(self) -> DataFrame:
        return self.table(STOPWORDS)

    @property
    def rating_lines(self) -> DataFrame:
        return self.table(RATING_LINES)

    @property
    def movie_lines(self) -> DataFrame:
        return self.table(MOVIE_LINES)

    @property
    def user_lines(self) -> DataFrame:
        return self.table(USER_LINES)

    @property
    def review_lines(self) -> DataFrame:
        return self.table(REVIEW_LINES)
