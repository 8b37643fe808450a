"""Results worked out by hand from a few made-up ratings and reviews with nulls, repeats, ties and unknown keys."""

from datetime import date

import pytest

from cinereview import jobs
from cinereview.plans import ratings, reviews
from cinereview.sources.tables import Tables
from tests.oracle import _norm, rows_of_spark

DAY = 86_400
TABLES = {
    "movies": (
        "movie_id long, title string, genres array<string>",
        [(1, "Fog", [" Drama ", "Drama", "drama"]), (2, "Fog", ["Drama", "War"]), (3, "Sea", None), (4, None, [])],
    ),
    "users": (
        "user_id long, gender string, age int, occupation int, zip_code string",
        [(1, "M", 18, 0, "00001"), (2, "F", 17, 0, None), (3, "m", None, 0, None), (4, None, 50, 0, None)],
    ),
    "ratings": (
        "user_id long, movie_id long, rating double, ts long",
        [
            (1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 1, 1.0, 31 * DAY), (3, 2, 5.0, None),
            (9, 2, 3.0, 365 * DAY), (None, 7, 2.0, 0), (1, 7, 2.0, 10), (4, 3, 0.5, 20),
        ],
    ),
    "reviews": (
        "id string, review string, category string, aspect string, sentiment string",
        [
            ("1", "Good good (bed)", "GENERAL", "HOTEL", "positive"),
            ("1", "Good good (bed)", "GENERAL", "HOTEL", "positive"),
            ("1", "Good good (bed)", "GENERAL", "HOTEL", "negative"),
            ("2", "bed, the", "GENERAL", None, "negative"),
            (None, "odd the", "STYLE", "HOTEL", "positive"),
            ("3", None, "GENERAL", "HOTEL", "neutral"),
            ("2", "a the", "GENERAL", "HOTEL", "Negative"),
        ],
    ),
    "stopwords": ("stopword string", [("the",), ("the",), ("The ",), ("two words",)]),
}

WORKED = {
    # Movies 2 and 7 tie at two ratings each.
    "most_rated_movies": [(1, 1, "Fog", 3, 3.0, 3 / 8), (2, 2, "Fog", 2, 4.0, 2 / 8), (3, 7, "UnknownMovie(7)", 2, 2.0, 2 / 8), (4, 3, "Sea", 1, 0.5, 1 / 8)],
    "user_rating_stats": [
        (1, 3, 2, 10 / 3, 0, 10), (2, 1, 1, 1.0, 31 * DAY, 31 * DAY), (3, 1, 1, 5.0, None, None),
        (4, 1, 1, 0.5, 20, 20), (9, 1, 1, 3.0, 365 * DAY, 365 * DAY),
    ],
    "rating_value_histogram": [(0.5, 1, 1 / 8), (1.0, 1, 1 / 8), (2.0, 2, 2 / 8), (3.0, 1, 1 / 8), (4.0, 2, 2 / 8), (5.0, 1, 1 / 8)],
    # Movie 1 lists Drama twice, so each of its ratings counts twice there.
    "genre_rating_share": [("Drama", 26 / 8, 8, 8 / 13, 2), ("War", 4.0, 2, 2 / 13, 1), ("drama", 3.0, 3, 3 / 13, 1)],
    "genre_rating_by_gender": [("Drama", 21 / 5, 1.0, 5, 2), ("drama", 4.0, 1.0, 2, 1), ("War", 5.0, None, 1, 0)],
    "genre_rating_by_age_band": [("Drama", "0-18", 3.0, 6), ("drama", "0-18", 3.0, 3)],
    "rater_segment_stats": [("M", "0-18", 10 / 3, 3), ("F", "0-18", 1.0, 1), ("M", "unknown", 5.0, 1), ("other", "35-50", 0.5, 1)],
    "duplicate_rating_rows": [(1, 1, 4.0, 0, 2)],
    "unknown_movie_ratings": [(7, 2, 1)],
    "unknown_user_ratings": [("null_user", 1, 0), ("unknown_user", 1, 1)],
    "shared_titles": [("Fog", 2, [1, 2])],
    "movie_rating_trend": [
        (1, date(1970, 1, 1), 2, 4.0), (1, date(1970, 2, 1), 1, 1.0), (2, date(1971, 1, 1), 1, 3.0),
        (3, date(1970, 1, 1), 1, 0.5), (7, date(1970, 1, 1), 2, 2.0),
    ],
    "genre_rating_trend": [("Drama", 1970, 6, 3.0), ("Drama", 1971, 1, 3.0), ("War", 1971, 1, 3.0), ("drama", 1970, 3, 3.0)],
    # A word seen only on a row without an id keeps its place with no occurrences.
    "category_word_counts": [("GENERAL", "good", 6), ("GENERAL", "bed", 4), ("GENERAL", "a", 1), ("STYLE", "odd", 0)],
    "word_review_frequency": [("good", 6, 1), ("bed", 4, 2), ("a", 1, 1), ("odd", 0, 0)],
    "category_vocabulary_size": [("GENERAL", 3, 11), ("STYLE", 0, 0)],
    "aspect_sentiment_counts": [("HOTEL", "positive", 1), ("HOTEL", "negative", 1), (None, "negative", 1), ("HOTEL", "neutral", 1), ("HOTEL", "Negative", 1)],
    "category_aspect_counts": [("GENERAL", "HOTEL", 3), ("GENERAL", None, 1), ("STYLE", "HOTEL", 0)],
    "sentiment_share_per_aspect": [("HOTEL", 3, 1, 1, 1 / 3, 1 / 3), (None, 1, 0, 1, 0.0, 1.0)],
    "top_words_per_aspect": [("HOTEL", "good", 6, 1), ("HOTEL", "bed", 3, 2), ("HOTEL", "a", 1, 3), ("HOTEL", "odd", 0, 4), (None, "bed", 1, 1)],
    # Among the negative rows bed and good tie.
    "top_words_per_category_sentiment": [
        ("GENERAL", "positive", "good", 4, 1), ("GENERAL", "positive", "bed", 2, 2), ("GENERAL", "negative", "bed", 2, 1),
        ("GENERAL", "negative", "good", 2, 2), ("GENERAL", "Negative", "a", 1, 1), ("STYLE", "positive", "odd", 0, 1),
    ],
    # Review 2 has two texts; the lesser, "a the", counts.
    "review_token_counts": [("1", 3, 3), ("2", 2, 1), ("3", 0, 0)],
    "stopword_removal_share": [("GENERAL", 13, 2, 2 / 13), ("STYLE", 2, 1, 0.5)],
    "conflicting_review_labels": [("1", "HOTEL", 3)],
    "duplicate_annotations": [("1", "GENERAL", "HOTEL", "positive", 15, 2)],
    "annotations_per_review": [("1", 3, 1, 1), ("2", 2, 2, 2), ("3", 1, 1, 0)],
    "review_label_values": [
        ("category", "GENERAL", 6, True), ("category", "STYLE", 1, False), ("aspect", "HOTEL", 6, True), ("aspect", None, 1, False),
        ("sentiment", "positive", 3, True), ("sentiment", "negative", 2, True), ("sentiment", "neutral", 1, True), ("sentiment", "Negative", 1, False),
    ],
    "stopword_hit_counts": [("the", 3), ("The ", 0), ("two words", 0)],
    "effective_stopwords": [("the", True), ("The ", False), ("two words", False)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("worked"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def same(df, rows) -> None:
    assert sorted(rows_of_spark(df), key=repr) == sorted((_norm(row) for row in rows), key=repr)


@pytest.mark.parametrize("job", WORKED)
def test_job_gives_the_worked_rows(spark, folder, job):
    same(getattr(jobs, job)(spark, folder), WORKED[job])


def test_thresholds_and_leanings(spark, folder):
    t = Tables(spark, folder)
    best = ratings.top_movies_per_genre(t.ratings, t.movies, min_ratings=2)
    same(best, [("Drama", 1, 2, "Fog", 4.0, 2), ("Drama", 2, 1, "Fog", 3.0, 3), ("War", 1, 2, "Fog", 4.0, 2), ("drama", 1, 1, "Fog", 3.0, 3)])
    same(ratings.movie_gender_gap(t.ratings, t.users, t.movies, min_each=1), [(1, "Fog", 4.0, 1.0, 2, 1, 3.0)])
    tokens = reviews.review_tokens(t.reviews, t.stopwords)
    same(reviews.polar_words(tokens, min_total=4), [("good", 4, 2, 1 / 3), ("bed", 2, 2, 0.0)])
    same(reviews.aspect_polar_words(tokens, min_total=1), [("HOTEL", "good", 4, 2, 1 / 3), ("HOTEL", "bed", 2, 1, 1 / 3), (None, "bed", 0, 1, -1.0)])
