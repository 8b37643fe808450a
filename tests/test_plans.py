"""Physical plan shapes that keep the jobs scalable, and results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from cinereview import jobs
from cinereview.plans import ratings, reviews
from cinereview.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "movie_rating_stats", "genre_rating_stats", "movie_rating_by_gender", "movie_rating_by_age_band",
        "top_related_words", "frequent_words", "most_negative_aspect", "parse_movie_lines",
        "review_token_counts", "stopword_hit_counts", "approx_distinct_raters_per_movie",
    ],
)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_stopwords_are_a_broadcast_anti_join(spark):
    plan = plan_of(jobs.review_tokens(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    df = jobs.top_positive_words(spark, data_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("WindowGroupLimit") >= 2


def test_genre_join_sees_per_movie_aggregates_not_ratings(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = plan_of(ratings.genre_rating_stats(t.ratings, t.movies))
    # The first aggregate (by movie) sits below the join with the genre lists.
    join_at = plan.find("Join")
    assert join_at > 0 and "HashAggregate" in plan[join_at:]


def test_scans_read_only_needed_columns(spark):
    df = jobs.reviews_per_aspect(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    assert "ReadSchema: struct<id:string,aspect:string>" in plan


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, parts):
    t = Tables(spark, data_dir("odd"))
    base_words = sorted(rows_of_spark(reviews.word_counts(reviews.review_tokens(t.reviews, t.stopwords))), key=repr)
    base_top = sorted(rows_of_spark(reviews.top_related_words(reviews.review_tokens(t.reviews, t.stopwords))), key=repr)
    base_stats = sorted(rows_of_spark(ratings.movie_rating_stats(t.ratings, t.movies)), key=repr)
    r = t.reviews.repartition(parts)
    assert sorted(rows_of_spark(reviews.word_counts(reviews.review_tokens(r, t.stopwords))), key=repr) == base_words
    assert sorted(rows_of_spark(reviews.top_related_words(reviews.review_tokens(r, t.stopwords))), key=repr) == base_top
    shuffled = t.ratings.repartition(parts, F.col("user_id"))
    assert sorted(rows_of_spark(ratings.movie_rating_stats(shuffled, t.movies)), key=repr) == base_stats


def test_counts_sum_to_the_rating_rows(spark):
    t = Tables(spark, data_dir("odd"))
    stats = ratings.movie_rating_stats(t.ratings, t.movies)
    assert stats.agg(F.sum("total_ratings")).collect()[0][0] == t.ratings.count()


def test_no_kept_token_is_a_stopword(spark):
    t = Tables(spark, data_dir("odd"))
    toks = reviews.review_tokens(t.reviews, t.stopwords)
    sw = t.stopwords
    assert toks.join(sw, toks.word == sw.stopword, "left_semi").count() == 0
