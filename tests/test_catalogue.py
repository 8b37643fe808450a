"""Merged listings and movie versions worked out by hand. All movies and ratings are made up for the test."""

import tempfile
from datetime import date
from itertools import permutations

import pytest

from cinereview.plans.catalogue import load_movie_deliveries, merge_movie_listings, read_movie_history
from cinereview.sources import snapshots

MOVIES = "movie_id long, title string, genres array<string>"
RATINGS = "user_id long, movie_id long, rating double, ts long"
BIG = 2**60

DELIVERIES = {
    "movies/2025-01-01/a.txt": ["1, Fog, Drama", "2, Sea, War"],
    "movies/2025-01-02/a.txt": ["1, Fog!, Drama", "bad"],
    "movies/2025-01-02/b.txt": ["1, Fog, Crime", "1, Fog, Drama|Crime"],
    "movies/2025-01-03/a.txt": ["1, Fog, Drama", "2, Sea, War"],
    "movies/latest/a.txt": ["3, Undated, War"],
    "movies/2025-13-01/a.txt": ["3, No such month, War"],
}
HISTORY = {
    (1, 1, "Fog", ("Drama",), date(2025, 1, 1), date(2025, 1, 2)),
    (1, 2, "Fog", ("Drama", "Crime"), date(2025, 1, 2), date(2025, 1, 3)),
    (1, 3, "Fog", ("Drama",), date(2025, 1, 3), None),
    (2, 1, "Sea", ("War",), date(2025, 1, 1), None),
}


def lines(spark, files):
    return spark.createDataFrame([(f, i + 1, line) for f in files for i, line in enumerate(DELIVERIES[f])], "file string, line_no long, line string")


def history(spark, root):
    return {(r.movie_id, r.version, r.title, tuple(r.genres), r.valid_from, r.valid_to) for r in read_movie_history(spark, root).collect()}


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="movie-history-") + "/store"


def test_all_deliveries_at_once(spark, root):
    assert load_movie_deliveries(spark, root, lines(spark, DELIVERIES))
    assert history(spark, root) == HISTORY


@pytest.mark.parametrize("order", list(permutations(["movies/2025-01-01/a.txt", "movies/2025-01-02/b.txt", "movies/2025-01-03/a.txt"]))[1::2])
def test_late_deliveries_correct_stored_versions(spark, root, order):
    for file in order:
        assert load_movie_deliveries(spark, root, lines(spark, [file]))
    assert history(spark, root) == HISTORY


def test_loading_again_writes_nothing(spark, root):
    load_movie_deliveries(spark, root, lines(spark, DELIVERIES))
    version = snapshots.current_version(spark, root)
    # The first file of a date that has a later one brings no news either.
    for files in (DELIVERIES, ["movies/2025-01-02/a.txt"], ["movies/latest/a.txt"], []):
        assert not load_movie_deliveries(spark, root, lines(spark, files))
    assert snapshots.current_version(spark, root) == version
    assert history(spark, root) == HISTORY


def test_spellings_of_one_title_are_one_movie(spark):
    movies = [
        (BIG + 2, "River, The (1990)", [" Drama ", "", None]),
        (BIG + 1, "  the  RIVER (1990)", ["War", "Drama"]),
        (3, "The River (1991)", None),
        (4, "The River", []),
        (5, "Café, A", ["drama"]),
        (6, "a café", ["Drama"]),
        (7, "A Cafe", None),
        (8, None, None),
        (9, None, None),
        (10, "", None),
        (11, "  ", None),
    ]
    ratings = [(1, BIG + 1, 4.0, 0), (1, BIG + 1, 4.0, 0), (2, BIG + 2, 1.0, None), (None, 9, 2.0, 0), (1, 99, 5.0, 0)]
    rows = merge_movie_listings(spark.createDataFrame(movies, MOVIES), spark.createDataFrame(ratings, RATINGS)).collect()
    got = {r.movie_id: (r.title, r.movie_ids, r.genres, r.avg_rating, r.total_ratings) for r in rows}
    assert len(rows) == len(got) == 9
    assert got[BIG + 1] == ("  the  RIVER (1990)", [BIG + 1, BIG + 2], ["Drama", "War"], 3.0, 3)
    assert got[5] == ("Café, A", [5, 6], ["Drama", "drama"], None, 0)
    assert got[9] == (None, [9], [], 2.0, 1)
    assert all(got[alone][1] == [alone] for alone in (3, 4, 7, 8, 10, 11))
