"""Approximate queries stay within their error bounds of exact counts."""

import pytest

from cinereview import jobs
from cinereview.plans import reviews
from cinereview.plans.approx import approx_distinct_per_key
from tests.conftest import data_dir
from tests.oracle import duck


def within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_raters_per_movie(spark, data):
    base = data_dir(data)
    got = {r["movie_id"]: (r["distinct_users"], r["total_ratings"]) for r in jobs.approx_distinct_raters_per_movie(spark, base).collect()}
    want = duck(base).execute(
        "SELECT movie_id, count(DISTINCT user_id), count(*) FROM ratings GROUP BY movie_id"
    ).fetchall()
    assert len(got) == len(want)
    for movie, distinct, total in want:
        est, n = got[movie]
        assert n == total and within(est, distinct), (movie, est, distinct)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reviews_per_category(spark, data):
    base = data_dir(data)
    got = {r["category"]: r["num_reviews"] for r in jobs.approx_reviews_per_category(spark, base).collect()}
    want = duck(base).execute("SELECT category, count(DISTINCT id) FROM reviews GROUP BY category").fetchall()
    assert len(got) == len(want)
    for cat, n in want:
        assert within(got[cat], n), (cat, got[cat], n)


def test_large_groups_use_the_sketch_within_bounds(spark):
    from pyspark.sql import functions as F

    # Made-up rows: 100,000 distinct values (each twice) in one group, past the sketch's exact mode.
    big = spark.range(0, 200_000).select(F.lit("a").alias("k"), (F.col("id") % 100_000).cast("int").alias("v"))
    small = spark.createDataFrame(
        [("b", i) for i in range(30)] + [("b", 3), (None, 1), (None, None)], "k string, v int"
    )
    got = {r["k"]: r["n"] for r in approx_distinct_per_key(big.unionByName(small), "k", "v", "n").collect()}
    assert got["b"] == 30 and got[None] == 1
    assert abs(got["a"] - 100_000) <= 5_000


def test_frequent_words_within_error(spark):
    base = data_dir("sf0.01")
    got = {r["word"]: r["freq"] for r in jobs.approx_frequent_words(spark, base).collect()}
    truth = dict(duck(base).execute(reviews.WORD_COUNTS_SQL).fetchall())
    for w, f in truth.items():
        if f > 500 * 1.01:
            assert w in got
        if f <= 500 * 0.99:
            assert w not in got
    for w, f in got.items():
        assert abs(f - truth[w]) <= 0.01 * truth[w]
