"""Reusable plan pieces on small hand-built rows (made up for the tests)."""

from pyspark.sql import functions as F

from cinereview.operators.aggregate import (
    distinct_count,
    latest_per_key,
    mean_and_count,
    ratio,
    segment_means,
)
from cinereview.operators.joins import attach_title, bounded_broadcast
from cinereview.operators.ranking import rows_with_max, top_k_per_group
from cinereview.session import work_dir


def test_mean_count_and_segments(spark):
    df = spark.createDataFrame(
        [(1, "M", 4.0), (1, "f", 3.0), (1, "X", 1.0), (2, None, 5.0)], "movie_id long, gender string, rating double"
    )
    mc = {r[0]: (r[1], r[2]) for r in mean_and_count(df, "movie_id").collect()}
    assert mc == {1: (8.0 / 3, 3), 2: (5.0, 1)}
    seg = segment_means(
        df, "movie_id", {"m": F.upper("gender") == "M", "f": F.upper("gender") == "F"}, with_counts={"m": "m_n"}
    )
    got = {r["movie_id"]: (r["m"], r["f"], r["m_n"]) for r in seg.collect()}
    assert got == {1: (4.0, 3.0, 1), 2: (None, None, 0)}


def test_distinct_count_keeps_null_keys_and_ignores_null_ids(spark):
    df = spark.createDataFrame(
        [("A", "1"), ("A", "1"), ("A", "2"), (None, "3"), ("B", None)], "label string, id string"
    )
    got = {r[0]: r[1] for r in distinct_count(df, "label").collect()}
    assert got == {"A": 2, None: 1, "B": 0}


def test_latest_per_key_takes_the_greatest_order(spark):
    df = spark.createDataFrame(
        [(1, "f1", 3, "a"), (1, "f2", 1, "b"), (1, "f1", 9, "c"), (2, "f1", 1, "d")],
        "k long, file string, line_no long, v string",
    )
    got = {r[0]: r[1] for r in latest_per_key(df, "k", ["file", "line_no"], ["v"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_top_k_breaks_ties_by_the_order_tail(spark):
    df = spark.createDataFrame(
        [("c", "z", 2), ("c", "a", 2), ("c", "m", 5), ("c", "q", 1), (None, "w", 1)], "g string, word string, n long"
    )
    top = top_k_per_group(df, "g", [F.desc("n"), F.asc("word")], 2)
    got = sorted((r["g"] or "", r["rank"], r["word"]) for r in top.collect())
    assert got == [("", 1, "w"), ("c", 1, "m"), ("c", 2, "a")]


def test_rows_with_max_keeps_ties_and_handles_empty_input(spark):
    df = spark.createDataFrame([("A", 3), ("B", 3), ("C", 1)], "aspect string, n long")
    assert sorted(r[0] for r in rows_with_max(df, "n").collect()) == ["A", "B"]
    assert rows_with_max(df.where("n > 10"), "n").count() == 0


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 4)], "a long, b long")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 0.25]


def test_bounded_broadcast_checks_the_bound(spark):
    small = spark.range(3)
    big = spark.range(10)
    assert "broadcast" in small.join(bounded_broadcast(small, 5), "id")._jdf.queryExecution().analyzed().toString()
    plan = big.join(bounded_broadcast(big, 5), "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan


def test_attach_title_falls_back_only_for_missing_movies(spark):
    stats = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 4.0)], "movie_id long, avg_rating double")
    movies = spark.createDataFrame([(1, "One"), (2, None)], "movie_id long, title string")
    got = {r["movie_id"]: r["title"] for r in attach_title(stats, movies).collect()}
    assert got == {1: "One", 2: None, 3: "UnknownMovie(3)"}
    assert attach_title(stats, movies).columns == ["movie_id", "title", "avg_rating"]


def test_work_dirs_are_fresh(spark):
    assert work_dir(spark, "x") != work_dir(spark, "x")
