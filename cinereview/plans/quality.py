"""Data-quality checks on the rating tables.

They surface what the analytics silently absorb: repeated rows, ratings of
movies or by users the dimensions do not know, and titles that do not
identify a movie. Anti joins against the one-row-per-key dimensions let
adaptive execution choose broadcast or a skew-split sort-merge join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows occurring at least twice with all four values equal (nulls equal)."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS copies
FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(*) >= 2
"""


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids with no movies row: their ratings and distinct non-null raters."""
    # Reduced to one row per movie before the join, so a movie with many ratings is one row there.
    per_rater = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = per_rater.groupBy("movie_id").agg(F.sum("n").alias("total_ratings"), F.count("user_id").alias("distinct_users"))
    unrated = ratings.where(F.col("movie_id").isNull()).agg(
        F.lit(None).cast("bigint").alias("movie_id"), F.count(F.lit(1)).alias("total_ratings"), F.count_distinct("user_id").alias("distinct_users")
    )
    return per_movie.join(movies.select("movie_id"), on="movie_id", how="left_anti").unionByName(unrated.where("total_ratings > 0"))


UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS total_ratings, count(DISTINCT user_id) AS distinct_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def unknown_user_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Two rows: ratings with a null user id, and ratings whose user id has no users row."""
    # One row per user before the join; a null id has no users row and stays one of them.
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(users.select("user_id"), on="user_id", how="left_anti")
    is_null = F.col("user_id").isNull()
    totals = per_user.agg(
        *(F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(name) for name, c in (("nulls", is_null), ("unknown", ~is_null))),
        F.count("user_id").alias("users"),
    )
    row = lambda kind, ratings_, users_: F.struct(F.lit(kind).alias("kind"), ratings_.alias("ratings"), users_.alias("distinct_users"))
    rows = F.array(row("null_user", F.col("nulls"), F.lit(0).cast("bigint")), row("unknown_user", F.col("unknown"), F.col("users")))
    return totals.select(F.inline(rows))


UNKNOWN_USER_RATINGS_SQL = """
SELECT 'null_user' AS kind, count(*) AS ratings, CAST(0 AS BIGINT) AS distinct_users
FROM ratings WHERE user_id IS NULL
UNION ALL
SELECT 'unknown_user', count(*), count(DISTINCT user_id)
FROM ratings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
"""


def shared_titles(movies: DataFrame) -> DataFrame:
    """Non-null titles carried by two or more movie ids, with the ids in ascending order.

    The id list is the requested output, so it is as long as the number of
    movies sharing that title; the count filter runs in the same aggregate.
    """
    return (
        movies.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("movie_count") >= 2)
    )


SHARED_TITLES_SQL = """
SELECT title, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- raters that can be singled out

RATER_ATTRIBUTES = ("gender", "age", "occupation", "zip_code")


def rater_attribute_risk(users: DataFrame, k: int = 5) -> DataFrame:
    """For every set of rater attributes, how many users it singles out or leaves among fewer than ``k``.

    Users look alike if all the set's attributes are equal as stored, null being equal to
    null. Users are first counted per combination of all attributes, and only those
    counts are grouped again for the smaller sets. No users give no rows.
    """
    alike = users.groupBy(*RATER_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    groups = alike.cube(*RATER_ATTRIBUTES).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"))
    # The first attribute has the highest bit, which is set where it is left out.
    bits = [1 << i for i in reversed(range(len(RATER_ATTRIBUTES)))]
    named = F.concat_ws(",", *[F.when(F.col("left_out").bitwiseAND(F.lit(bit)) == 0, F.lit(a)) for a, bit in zip(RATER_ATTRIBUTES, bits)])
    sets = groups.where(F.col("left_out") < sum(bits)).groupBy(named.alias("attributes")).agg(
        F.count(F.lit(1)).alias("combinations"),
        F.count_if(F.col("n") == 1).alias("unique_users"),
        F.coalesce(F.sum(F.when(F.col("n") < k, F.col("n"))), F.lit(0)).alias("exposed_users"),
        F.sum("n").alias("users"),
    )
    return sets.select("attributes", "combinations", "unique_users", "exposed_users", (F.col("unique_users") / F.col("users")).alias("unique_share"))


RATER_ATTRIBUTE_RISK_SQL = "UNION ALL".join(
    f"""
SELECT '{",".join(chosen)}' AS attributes, count(*) AS combinations, count(*) FILTER (WHERE n = 1) AS unique_users,
       coalesce(sum(n) FILTER (WHERE n < 5), 0) AS exposed_users, count(*) FILTER (WHERE n = 1) / sum(n) AS unique_share
FROM (SELECT count(*) AS n FROM users GROUP BY {",".join(chosen)})
"""
    for size in range(1, len(RATER_ATTRIBUTES) + 1)
    for chosen in combinations(RATER_ATTRIBUTES, size)
)
