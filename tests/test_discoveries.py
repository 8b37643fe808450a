"""Surges, exposed raters, review search, guessed sentiment and back-tests, worked out by hand. All rows are made up for the test."""

import math
import tempfile
from datetime import date

import pytest
from cinereview.plans.quality import rater_attribute_risk
from cinereview.plans.search import search_reviews, write_review_index
from cinereview.plans.sentiment import guess_missing_sentiment

RATINGS = "user_id long, movie_id long, rating double, ts long"
REVIEWS = "id string, review string, category string, aspect string, sentiment string"
WEEK = 7 * 86400
#: Monday, 1 January 2024, 0:00 UTC.
MONDAY = 1704067200


def test_nulls_are_alike_and_larger_sets_expose_more(spark):
    users = [(1, None, 30, 1, "0"), (2, None, 30, 2, "0"), (3, "M", 30, 1, "0"), (4, "m", 30, 1, None)]
    rows = rater_attribute_risk(spark.createDataFrame(users, "user_id long, gender string, age int, occupation int, zip_code string"), k=3).collect()
    got = {r.attributes: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows) == 15
    assert got["gender"] == (3, 2, 4, 0.5)
    assert got["age"] == (1, 0, 0, 0.0)
    assert got["gender,age,occupation,zip_code"] == (4, 4, 4, 1.0)


def test_search_ranks_rare_words_and_ties_by_id(spark):
    reviews = [(i, t, None, None, None) for i, t in [("b", "Pool, clean pool"), ("a", "pool (clean) POOL"), ("c", "the bar"), ("d", "clean room"), ("e", None), ("f", "the"), (None, "pool")]]
    root = tempfile.mkdtemp(prefix="review-index-") + "/index"
    write_review_index(spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame([("the",), (None,)], "stopword string"), root)
    found = search_reviews(spark, root, ["clean POOL", "the", "nothing", "", "clean POOL", "bar"], k=2).orderBy("search", "rank").collect()
    assert [(r.search, r.rank, r.id) for r in found] == [("bar", 1, "c"), ("clean POOL", 1, "a"), ("clean POOL", 2, "b")]
    # Four reviews have words, 9 in all; one of them has "bar", alone.
    assert found[0].score == pytest.approx(math.log(1 + 3.5 / 1.5) * 2.2 / (1.3 + 0.9 * 1 / (9 / 4)))
    assert found[1].score == found[2].score


def test_an_index_without_reviews_answers_nothing(spark):
    root = tempfile.mkdtemp(prefix="review-index-") + "/index"
    write_review_index(spark.createDataFrame([], REVIEWS), spark.createDataFrame([], "stopword string"), root)
    assert search_reviews(spark, root).collect() == []


def test_guessed_sentiment(spark):
    rows = [("1", "good good", None, None, "positive"), ("2", "good", None, None, "positive"), ("3", "bad the", None, None, "negative")]
    rows += [("4", "BAD, bad", None, None, None), ("5", None, None, None, None), ("5", None, None, None, None), ("6", "the unknown", None, None, None)]
    rows += [("7", "bad", None, None, None), ("7", "bad", None, None, "neutral"), (None, "bad", None, None, None)]
    stopwords = spark.createDataFrame([("the",)], "stopword string")
    got = {r.id: (r.sentiment, r.lean) for r in guess_missing_sentiment(spark.createDataFrame(rows, REVIEWS), stopwords).collect()}
    bad = math.log(1 / 5) - math.log(2 / 3)
    assert got == {"4": ("negative", pytest.approx(math.log(2) + 2 * bad)), "5": ("positive", pytest.approx(math.log(2))), "6": ("positive", pytest.approx(math.log(2)))}
    assert guess_missing_sentiment(spark.createDataFrame(rows[:2] + rows[3:], REVIEWS), stopwords).collect() == []
