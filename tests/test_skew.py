"""Join-heavy queries stay right on the plans used at scale: sort-merge joins, not broadcasts.

Automatic broadcasts are turned off and adaptive skew handling is enabled with
tiny thresholds, while one movie and one user hold a third of all ratings
(extra rows made up for the test).
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinereview.plans import ingest, quality, ratings
from cinereview.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture(scope="module")
def skewed(spark):
    t = Tables(spark, data_dir("odd"))
    base = t.ratings
    n = base.count() // 2
    hot = spark.range(n).select(
        F.lit(3).cast("bigint").alias("user_id"),
        F.lit(1).cast("bigint").alias("movie_id"),
        ((F.col("id") % 10) / 2.0).alias("rating"),
        (F.lit(1_600_000_000) + F.col("id")).alias("ts"),
    )
    folder = tempfile.mkdtemp(prefix="skewed-")
    path = os.path.join(folder, "ratings.parquet")
    base.unionByName(hot).repartition(12).write.parquet(path)
    con = duck(data_dir("odd"))
    con.execute(f"CREATE OR REPLACE VIEW ratings AS SELECT * FROM read_parquet('{path}/*.parquet')")
    previous = {k: spark.conf.get(k) for k in SCALE_CONF}
    for k, v in SCALE_CONF.items():
        spark.conf.set(k, v)
    yield spark.read.parquet(path), t, con
    for k, v in previous.items():
        spark.conf.set(k, v)


CASES = {
    "movie_rating_stats": (lambda r, t: ratings.movie_rating_stats(r, t.movies), ratings.MOVIE_RATING_STATS_SQL),
    "genre_rating_stats": (lambda r, t: ratings.genre_rating_stats(r, t.movies), ratings.GENRE_RATING_STATS_SQL),
    "movie_rating_by_gender": (
        lambda r, t: ratings.movie_rating_by_gender(r, t.users, t.movies), ratings.MOVIE_RATING_BY_GENDER_SQL),
    "movie_rating_by_age_band": (
        lambda r, t: ratings.movie_rating_by_age_band(r, t.users, t.movies), ratings.MOVIE_RATING_BY_AGE_BAND_SQL),
    "genre_rating_by_gender": (
        lambda r, t: ratings.genre_rating_by_gender(r, t.movies, t.users), ratings.GENRE_RATING_BY_GENDER_SQL),
    "rater_segment_stats": (lambda r, t: ratings.rater_segment_stats(r, t.users), ratings.RATER_SEGMENT_STATS_SQL),
    "user_rating_stats": (lambda r, t: ratings.user_rating_stats(r), ratings.USER_RATING_STATS_SQL),
    "top_movies_per_genre": (lambda r, t: ratings.top_movies_per_genre(r, t.movies), ratings.TOP_MOVIES_PER_GENRE_SQL),
    "unknown_movie_ratings": (lambda r, t: quality.unknown_movie_ratings(r, t.movies), quality.UNKNOWN_MOVIE_RATINGS_SQL),
    "unknown_user_ratings": (lambda r, t: quality.unknown_user_ratings(r, t.users), quality.UNKNOWN_USER_RATINGS_SQL),
    "upsert_movies": (lambda r, t: ingest.upsert_movies(t.movies, t.movie_lines), ingest.UPSERT_MOVIES_SQL),
    "upsert_users": (lambda r, t: ingest.upsert_users(t.users, t.user_lines), ingest.UPSERT_USERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_join_queries_with_hot_keys_and_no_broadcast(skewed, name):
    r, t, con = skewed
    build, sql = CASES[name]
    df = build(r, t)
    assert_same(df, con, sql)
    # After running, the plan is the final adaptive one: joins ran as sort-merge joins.
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    if name not in ("user_rating_stats",):
        assert "SortMergeJoin" in plan
