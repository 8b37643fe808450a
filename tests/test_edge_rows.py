"""Hand-built landing lines with the awkward cases, and results worked out by hand.

All rows here are made up for the tests.
"""

import pytest

from cinereview.plans import reviews as V
from cinereview.plans.reports import Parsed, report_rows
from cinereview.sources import landing

MOVIE_LINES = [
    "1, Alpha (2001), Drama|War",
    "2, Good, Bad, Odd (1966), Drama|Drama|",
    "3, Old Title, Comedy",
    "3, Alpha (2001), Comedy",
    "4, Never Rated (2010), Horror",
    "5, No genre field",
    "x, Bad Id, Drama",
]
USER_LINES = [
    "10, M, 18, 1, 00501",
    "11, f, 35, 1, 00502",
    "12, X, 50, 1, 00503",
    "13, F, 51, 1, 00504",
    "14, M, old, 1, 00505",
]
RATINGS_1 = [
    "10, 1, 4.0, 100",
    "11, 1, 4.5, 101",
    "13, 1, 4.0, 102",
    "14, 1, 4.0, 103",
    "12, 2, 3.0, 104",
    "10, 9, 2.0, 105",
]
RATINGS_2 = [
    "12, 2, 3.0, 104\r",
    "abc, 3, 5.0, 106",
    "99, 3, 4.0, later",
    "10, 1, 1.0,",
    "",
    "10, 1, high, 107",
]
REVIEW_LINES = [
    "1;Phòng ĐẸP, và (rất) sạch;GENERAL;ROOMS;positive",
    "1;Phòng ĐẸP, và (rất) sạch;CLEANLINESS;ROOMS;positive",
    '2;"phòng" cũ. hôm nay;GENERAL;ROOMS;negative',
    "3;giá*giá cao;PRICES;HOTEL;negative",
    "4;;GENERAL;HOTEL;Negative",
    ";phòng;GENERAL;HOTEL;positive",
]
STOPWORDS = ["và", "rất", "và", "hôm nay"]


def lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, text) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


@pytest.fixture(scope="module")
def parsed(spark):
    return Parsed.from_landing(
        lines(spark, {"ratings_1.txt": RATINGS_1, "ratings_2.txt": RATINGS_2}),
        lines(spark, {"movies.txt": MOVIE_LINES}),
        lines(spark, {"users.txt": USER_LINES}),
        lines(spark, {"reviews.txt": REVIEW_LINES}),
        spark.createDataFrame([(s,) for s in STOPWORDS], "stopword string"),
    )


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_movie_report_lines(parsed):
    got = {k: v["line"] for k, v in by_key(report_rows("movie_rating_report", parsed), "movie_id").items()}
    assert got == {
        1: "Alpha (2001)\tAverageRating: 4.12 (TotalRatings: 4)",
        2: "Good, Bad, Odd (1966)\tAverageRating: 3.00 (TotalRatings: 2)",
        3: "Alpha (2001)\tAverageRating: 4.50 (TotalRatings: 2)",
        9: "UnknownMovie(9)\tAverageRating: 2.00 (TotalRatings: 1)",
    }


def test_gender_and_age_band_lines(parsed):
    gender = {k: v["line"] for k, v in by_key(report_rows("gender_rating_report", parsed), "movie_id").items()}
    assert gender == {
        1: "Alpha (2001)\tMale_Avg: 4.00, Female_Avg: 4.25",
        2: "Good, Bad, Odd (1966)\tMale_Avg: N/A, Female_Avg: N/A",
        9: "UnknownMovie(9)\tMale_Avg: 2.00, Female_Avg: N/A",
    }
    bands = {k: v["line"] for k, v in by_key(report_rows("age_band_rating_report", parsed), "movie_id").items()}
    assert bands == {
        1: "Alpha (2001)\t[0-18: 4.00, 18-35: 4.50, 35-50: N/A, 50+: 4.00]",
        2: "Good, Bad, Odd (1966)\t[0-18: N/A, 18-35: N/A, 35-50: 3.00, 50+: N/A]",
        9: "UnknownMovie(9)\t[0-18: 2.00, 18-35: N/A, 35-50: N/A, 50+: N/A]",
    }


def test_genre_lines_count_repeated_genres_twice(parsed):
    got = {k: v["line"] for k, v in by_key(report_rows("genre_rating_report", parsed), "genre").items()}
    assert got == {
        "Comedy": "Comedy\tAverageRating: 4.50 (TotalRatings: 2)",
        "Drama": "Drama\tAverageRating: 3.56 (TotalRatings: 8)",
        "War": "War\tAverageRating: 4.12 (TotalRatings: 4)",
    }


def test_top_rated_needs_enough_ratings(parsed):
    assert report_rows("top_rated_movie_report", parsed).count() == 0
    from cinereview.plans.reports import top_rated_movie_report

    row = top_rated_movie_report(parsed, min_ratings=2).collect()
    assert [r["line"] for r in row] == [
        "Alpha (2001) is the highest rated movie with an average rating of 4.50 among movies with at least 2 ratings."
    ]


def test_rejections_and_user_attributes(spark, parsed):
    users = {r["user_id"]: (r["gender"], r["age"]) for r in parsed.users.collect()}
    assert users[14] == ("M", None) and users[11] == ("f", 35)
    rejected = landing.rejected_lines(
        {
            "rating": lines(spark, {"ratings_1.txt": RATINGS_1, "ratings_2.txt": RATINGS_2}),
            "movie": lines(spark, {"movies.txt": MOVIE_LINES}),
        }
    )
    got = sorted((r["source"], r["line_no"], r["reason"]) for r in rejected.collect())
    assert got == [
        ("movie", 6, "fields"),
        ("movie", 7, "number"),
        ("rating", 4, "fields"),
        ("rating", 5, "blank"),
        ("rating", 6, "number"),
    ]
    movies = {r["movie_id"]: (r["title"], r["genres"]) for r in parsed.movies.collect()}
    assert movies[2] == ("Good, Bad, Odd (1966)", ["Drama", "Drama"])
    assert movies[3] == ("Alpha (2001)", ["Comedy"])


def test_review_queries(parsed):
    toks = V.review_tokens(parsed.annotations, parsed.stopwords)
    assert toks.count() == 14
    words = [(r["word"], r["freq"]) for r in V.frequent_words(toks, threshold=1).collect()]
    assert words == [("phòng", 3), ("giá", 2), ("sạch", 2), ("đẹp", 2)]
    cats = [(r["category"], r["num_reviews"]) for r in V.reviews_per_category(parsed.annotations).collect()]
    assert cats == [("GENERAL", 3), ("CLEANLINESS", 1), ("PRICES", 1)]
    assert sorted(tuple(r) for r in V.most_negative_aspect(parsed.annotations).collect()) == [
        ("HOTEL", 1),
        ("ROOMS", 1),
    ]
    assert [tuple(r) for r in V.most_positive_aspect(parsed.annotations).collect()] == [("ROOMS", 1)]

    def top(df):
        return sorted((r["category"], r["rank"], r["word"], r["freq"]) for r in df.collect())

    assert top(V.top_positive_words(toks, k=2)) == [
        ("CLEANLINESS", 1, "phòng", 1), ("CLEANLINESS", 2, "sạch", 1),
        ("GENERAL", 1, "phòng", 1), ("GENERAL", 2, "sạch", 1),
    ]
    assert top(V.top_negative_words(toks, k=2)) == [
        ("GENERAL", 1, "cũ.", 1), ("GENERAL", 2, "hôm", 1),
        ("PRICES", 1, "giá", 2), ("PRICES", 2, "cao", 1),
    ]
    assert top(V.top_related_words(toks, k=2)) == [
        ("CLEANLINESS", 1, "phòng", 1), ("CLEANLINESS", 2, "sạch", 1),
        ("GENERAL", 1, "phòng", 2), ("GENERAL", 2, "cũ.", 1),
        ("PRICES", 1, "giá", 2), ("PRICES", 2, "cao", 1),
    ]


def test_delimited_lines_write_nulls_as_empty(parsed):
    got = {r["line"] for r in report_rows("review_token_export", parsed).collect()}
    assert ";phòng;GENERAL;HOTEL;positive" in got
    assert "2;cũ.;GENERAL;ROOMS;negative" in got
