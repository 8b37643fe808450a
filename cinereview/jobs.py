"""Runnable jobs: one function per query, taking a session and a table folder.

Each function reads the tables it needs from ``<base_dir>/<table>.parquet``
and returns the result DataFrame without running it. Parameters keep the
documented defaults; call the plan functions in ``cinereview.plans`` directly
to pass other values or other DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinereview.plans import (
    adjusted,
    approx,
    backtest,
    catalogue,
    cooccurrence,
    ingest,
    nightly_load,
    quality,
    ratings,
    recommend,
    reviews,
    rings,
    search,
    sentiment,
    surges,
    text_jobs,
)
from cinereview.plans.reports import REPORTS, Parsed, run_report, run_reports
from cinereview.session import state_dir, work_dir
from cinereview.sources import landing, snapshots
from cinereview.sources.stopwords import effective_stopwords as _effective_stopwords
from cinereview.sources.tables import Tables
from cinereview.sources.text_files import write_text_files
from cinereview.streaming import queries as S
from cinereview.streaming.sources import stream_table, waiting_rows
from cinereview.streaming.visits import run_rater_visits


def _landing(t: Tables) -> dict[str, DataFrame]:
    return {
        "rating": t.rating_lines,
        "movie": t.movie_lines,
        "user": t.user_lines,
        "review": t.review_lines,
    }


def _reviews(t: Tables) -> DataFrame:
    """The reviews table."""
    return t.reviews


def _tokens(t: Tables) -> DataFrame:
    return reviews.review_tokens(_reviews(t), t.stopwords)


# --------------------------------------------------------------------------- ingest


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings from rating landing lines; malformed lines dropped."""
    return landing.parse_rating_lines(Tables(spark, base_dir).rating_lines)


def parse_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per movie id from movie landing lines; the latest valid line wins."""
    return landing.parse_movie_lines(Tables(spark, base_dir).movie_lines)


def parse_user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user id; each attribute from the latest line supplying it."""
    return landing.parse_user_lines(Tables(spark, base_dir).user_lines)


def parse_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annotation rows from ';'-separated review landing lines."""
    return landing.parse_review_lines(Tables(spark, base_dir).review_lines)


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing line its parser rejects, with the reason, written to a new quarantine table."""
    return landing.write_quarantine(_landing(Tables(spark, base_dir)), work_dir(spark, "quarantine"))


def landing_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, kept and rejected per landing file."""
    return landing.landing_file_summary(_landing(Tables(spark, base_dir)))


def effective_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stop-word entries and whether each can ever remove a token."""
    return _effective_stopwords(Tables(spark, base_dir).stopwords)


# --------------------------------------------------------------------------- ratings


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count of every rated movie with its title."""
    t = Tables(spark, base_dir)
    return ratings.movie_rating_stats(t.ratings, t.movies)


def top_rated_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest mean rating among movies with at least 5 ratings."""
    t = Tables(spark, base_dir)
    return ratings.top_rated_movie(t.ratings, t.movies)


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count per genre."""
    t = Tables(spark, base_dir)
    return ratings.genre_rating_stats(t.ratings, t.movies)


def movie_rating_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male and female mean rating per movie."""
    t = Tables(spark, base_dir)
    return ratings.movie_rating_by_gender(t.ratings, t.users, t.movies)


def movie_rating_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie in four rater age bands."""
    t = Tables(spark, base_dir)
    return ratings.movie_rating_by_age_band(t.ratings, t.users, t.movies)


def movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per movie and trimmed listed genre."""
    return ratings.movie_genres(Tables(spark, base_dir).movies)


def users_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user with an age band and normalised gender."""
    return ratings.users_age_band(Tables(spark, base_dir).users)


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best-rated movies per genre among movies with at least 5 ratings."""
    t = Tables(spark, base_dir)
    return ratings.top_movies_per_genre(t.ratings, t.movies)


def genre_rating_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male and female means and counts per genre."""
    t = Tables(spark, base_dir)
    return ratings.genre_rating_by_gender(t.ratings, t.movies, t.users)


def genre_rating_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count per genre and rater age band."""
    t = Tables(spark, base_dir)
    return ratings.genre_rating_by_age_band(t.ratings, t.movies, t.users)


def most_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most-rated movies and their share of all ratings."""
    t = Tables(spark, base_dir)
    return ratings.most_rated_movies(t.ratings, t.movies)


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-rater counts, distinct movies, mean and time span."""
    return ratings.user_rating_stats(Tables(spark, base_dir).ratings)


def rating_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per distinct rating value."""
    return ratings.rating_value_histogram(Tables(spark, base_dir).ratings)


def movie_gender_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male minus female mean for movies with 20+ ratings from each."""
    t = Tables(spark, base_dir)
    return ratings.movie_gender_gap(t.ratings, t.users, t.movies)


def genre_rating_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre statistics with share of genre-counted ratings and rated movies."""
    t = Tables(spark, base_dir)
    return ratings.genre_rating_share(t.ratings, t.movies)


def rater_segment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count per (gender, age band) segment of raters."""
    t = Tables(spark, base_dir)
    return ratings.rater_segment_stats(t.ratings, t.users)


def duplicate_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows repeated with all four values equal."""
    return quality.duplicate_rating_rows(Tables(spark, base_dir).ratings)


def unknown_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated movie ids missing from movies."""
    t = Tables(spark, base_dir)
    return quality.unknown_movie_ratings(t.ratings, t.movies)


def unknown_user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings with a null or unknown user, per kind."""
    t = Tables(spark, base_dir)
    return quality.unknown_user_ratings(t.ratings, t.users)


def shared_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles carried by more than one movie id."""
    return quality.shared_titles(Tables(spark, base_dir).movies)


# --------------------------------------------------------------------------- reviews


def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept word occurrences of every annotation row."""
    return _tokens(Tables(spark, base_dir))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every kept word."""
    return reviews.word_counts(_tokens(Tables(spark, base_dir)))


def frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words occurring more than 500 times, most frequent first."""
    return reviews.frequent_words(_tokens(Tables(spark, base_dir)))


def reviews_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews per category."""
    return reviews.reviews_per_category(Tables(spark, base_dir).reviews)


def reviews_per_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews per aspect."""
    return reviews.reviews_per_aspect(Tables(spark, base_dir).reviews)


def most_negative_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aspect(s) with the most distinct negative reviews."""
    return reviews.most_negative_aspect(Tables(spark, base_dir).reviews)


def most_positive_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aspect(s) with the most distinct positive reviews."""
    return reviews.most_positive_aspect(Tables(spark, base_dir).reviews)


def top_positive_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent words per category in positive rows."""
    return reviews.top_positive_words(_tokens(Tables(spark, base_dir)))


def top_negative_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent words per category in negative rows."""
    return reviews.top_negative_words(_tokens(Tables(spark, base_dir)))


def top_related_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent words per category over all rows."""
    return reviews.top_related_words(_tokens(Tables(spark, base_dir)))


def category_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per (category, word)."""
    return reviews.category_word_counts(_tokens(Tables(spark, base_dir)))


def aspect_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews per (aspect, sentiment)."""
    return reviews.aspect_sentiment_counts(Tables(spark, base_dir).reviews)


def category_aspect_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews per (category, aspect)."""
    return reviews.category_aspect_counts(Tables(spark, base_dir).reviews)


def sentiment_share_per_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of each aspect's distinct reviews."""
    return reviews.sentiment_share_per_aspect(Tables(spark, base_dir).reviews)


def top_words_per_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent words per aspect."""
    return reviews.top_words_per_aspect(_tokens(Tables(spark, base_dir)))


def top_words_per_category_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent words per (category, sentiment)."""
    return reviews.top_words_per_category_sentiment(_tokens(Tables(spark, base_dir)))


def word_review_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word: occurrences and distinct reviews."""
    return reviews.word_review_frequency(_tokens(Tables(spark, base_dir)))


def category_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct kept words and occurrences per category."""
    return reviews.category_vocabulary_size(_tokens(Tables(spark, base_dir)))


def review_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per review before and after stop-word removal."""
    t = Tables(spark, base_dir)
    return reviews.review_token_counts(t.reviews, t.stopwords)


def stopword_removal_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of token occurrences removed as stop words, per category."""
    t = Tables(spark, base_dir)
    return reviews.stopword_removal_share(_reviews(t), t.stopwords)


def polar_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words leaning clearly positive or negative."""
    return reviews.polar_words(_tokens(Tables(spark, base_dir)))


def conflicting_review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews labelled both positive and negative on one aspect."""
    return reviews.conflicting_review_labels(Tables(spark, base_dir).reviews)


def duplicate_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annotation rows repeated with all five fields equal."""
    return reviews.duplicate_annotations(Tables(spark, base_dir).reviews)


def annotations_per_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annotation rows, label pairs and distinct texts per review id."""
    return reviews.annotations_per_review(Tables(spark, base_dir).reviews)


def review_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label value with its count and whether it is known."""
    return reviews.review_label_values(Tables(spark, base_dir).reviews)


def stopword_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences removed by each distinct stop-word entry."""
    t = Tables(spark, base_dir)
    return reviews.stopword_hit_counts(_reviews(t), t.stopwords)


# --------------------------------------------------------------------------- reports


def _report(name: str, spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one report into a new folder under the shared checkpoint folder and return its rows in order."""
    t = Tables(spark, base_dir)
    parsed = Parsed.from_landing(**{table: getattr(t, table) for table in REPORTS[name].inputs})
    return run_report(spark, name, parsed, work_dir(spark, "reports"))


def movie_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines of each rated movie's mean and count, from landing files."""
    return _report("movie_rating_report", spark, base_dir)


def top_rated_movie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report line of the best-rated movie with at least 5 ratings, from landing files."""
    return _report("top_rated_movie_report", spark, base_dir)


def genre_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines of mean and count per genre, from landing files."""
    return _report("genre_rating_report", spark, base_dir)


def gender_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines of male and female means per movie, from landing files."""
    return _report("gender_rating_report", spark, base_dir)


def age_band_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines of age-band means per movie, from landing files."""
    return _report("age_band_rating_report", spark, base_dir)


def review_token_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delimited lines of every kept word occurrence, from review landing files."""
    return _report("review_token_export", spark, base_dir)


def review_word_label_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent words and distinct reviews per category and aspect, from review landing files."""
    return _report("review_word_label_report", spark, base_dir)


def aspect_extremes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most negative and most positive aspects, from review landing files."""
    return _report("aspect_extremes_report", spark, base_dir)


def sentiment_top_words_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five words per category in positive and negative rows, from review landing files."""
    return _report("sentiment_top_words_report", spark, base_dir)


def category_top_words_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five words per category, from review landing files."""
    return _report("category_top_words_report", spark, base_dir)


def nightly_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every report job into new folders under the shared checkpoint folder.

    Returns one (job, output, rows) row per written output.
    """

    t = Tables(spark, base_dir)
    return run_reports(
        spark, t.rating_lines, t.movie_lines, t.user_lines, t.review_lines, t.stopwords,
        work_dir(spark, "nightly-reports"),
    )


# --------------------------------------------------------------------------- ingest into managed tables


def upsert_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies after merging the movie landing lines, stored as a new snapshot."""
    t = Tables(spark, base_dir)
    root = state_dir(spark, "movies")
    snapshots.start(t.movies, root)
    ingest.merge_into_snapshot(spark, root, t.movie_lines, ingest.upsert_movies)
    return snapshots.read_current(spark, root)


def upsert_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users after an attribute-wise merge of the user landing lines, stored as a new snapshot."""
    t = Tables(spark, base_dir)
    root = state_dir(spark, "users")
    snapshots.start(t.users, root)
    ingest.merge_into_snapshot(spark, root, t.user_lines, ingest.upsert_users)
    return snapshots.read_current(spark, root)


def ingest_rating_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings table after loading every rating landing file once."""
    t = Tables(spark, base_dir)
    root = state_dir(spark, "ratings")
    ingest.ingest_rating_files(spark, root, t.rating_lines)
    loaded = ingest.read_loaded(spark, root, ingest.RATING_SCHEMA)
    return t.ratings.select(*loaded.columns).unionByName(loaded)


def ingest_review_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reviews table after loading every review landing file once."""
    t = Tables(spark, base_dir)
    root = state_dir(spark, "reviews")
    ingest.ingest_review_files(spark, root, t.review_lines)
    loaded = ingest.read_loaded(spark, root, ingest.REVIEW_SCHEMA)
    return t.reviews.select(*loaded.columns).unionByName(loaded)


def incremental_movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie sums and counts over ratings, with every rating file folded in once."""
    t = Tables(spark, base_dir)
    root = state_dir(spark, "rating-state")
    snapshots.start(ingest.initial_rating_state(t.ratings), root)
    ingest.fold_into_snapshot(spark, root, t.rating_lines)
    return ingest.rating_state_stats(snapshots.read_current(spark, root), t.movies)


def nightly_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all four landing tables at once; how many rows each stored table gained and changed."""
    t = Tables(spark, base_dir)
    root = state_dir(spark, "nightly-store")
    nightly_load.start_store(spark, root, {name: t.table(name) for name in nightly_load.SOURCES})
    return nightly_load.nightly_load(spark, root, {name: t.table(f"{source}_lines") for name, (source, _) in nightly_load.SOURCES.items()})


# --------------------------------------------------------------------------- streaming


def streaming_movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie mean and count maintained over the rating stream, with titles."""
    t = Tables(spark, base_dir)
    stream = stream_table(spark, base_dir, "ratings")
    return S.run_movie_rating_stats(spark, stream, t.movies, state_dir(spark, "stream-movie-stats"), waiting_rows=waiting_rows(spark, base_dir, "ratings"))


def streaming_daily_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie daily counts and means over the rating stream, late rows included."""
    stream = stream_table(spark, base_dir, "ratings")
    return S.run_daily_movie_ratings(spark, stream, state_dir(spark, "stream-daily"), waiting_rows=waiting_rows(spark, base_dir, "ratings"))


def streaming_daily_ratings_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie daily counts over the rating stream, dropping rows two days behind the latest seen."""
    stream = stream_table(spark, base_dir, "ratings")
    return S.run_daily_ratings_watermarked(spark, stream, state_dir(spark, "stream-daily-wm"), waiting_rows=waiting_rows(spark, base_dir, "ratings"))


def streaming_rating_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating stream with exact repeats removed, each distinct row appended once."""
    stream = stream_table(spark, base_dir, "ratings")
    return S.run_rating_dedup(spark, stream, state_dir(spark, "stream-dedup"), waiting_rows=waiting_rows(spark, base_dir, "ratings"))


def streaming_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts maintained over the review stream; words above 500 occurrences."""
    t = Tables(spark, base_dir)
    stream = stream_table(spark, base_dir, "reviews")
    return S.run_frequent_words(spark, stream, t.stopwords, state_dir(spark, "stream-words"), waiting_rows=waiting_rows(spark, base_dir, "reviews"))


def streaming_reviews_per_aspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct review counts per aspect maintained over the review stream."""
    stream = stream_table(spark, base_dir, "reviews")
    return S.run_reviews_per_aspect(spark, stream, state_dir(spark, "stream-aspects"), waiting_rows=waiting_rows(spark, base_dir, "reviews"))


def streaming_rating_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings parsed from rating landing lines as they arrive, bad lines quarantined."""
    stream = stream_table(spark, base_dir, "rating_lines")
    return S.run_rating_line_ingest(spark, stream, state_dir(spark, "stream-line-ingest"))


def streaming_rater_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rater's visits, with a day or more between them, maintained over the rating stream."""
    stream = stream_table(spark, base_dir, "ratings")
    return run_rater_visits(spark, stream, state_dir(spark, "stream-visits"), waiting_rows=waiting_rows(spark, base_dir, "ratings"))


# --------------------------------------------------------------------------- approximate


def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters per movie, with the exact rating count."""
    return approx.approx_distinct_raters_per_movie(Tables(spark, base_dir).ratings)


def approx_reviews_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviews per category."""
    return approx.approx_reviews_per_category(Tables(spark, base_dir).reviews)


def approx_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words above 500 occurrences, counts within 1%."""
    return approx.approx_frequent_words(_tokens(Tables(spark, base_dir)))


def movie_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rating count and mean per movie."""
    return ratings.movie_rating_trend(Tables(spark, base_dir).ratings)


def genre_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly rating count and mean per genre."""
    t = Tables(spark, base_dir)
    return ratings.genre_rating_trend(t.ratings, t.movies)


def aspect_polar_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words leaning positive or negative within each aspect."""
    return reviews.aspect_polar_words(_tokens(Tables(spark, base_dir)))


def rater_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new raters who still rate in later months."""
    return ratings.rater_retention(Tables(spark, base_dir).ratings)


# --------------------------------------------------------------------------- fair scores, likes and words that go together


def rater_adjusted_movie_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie scores that allow for strict and lenient raters and for few ratings."""
    t = Tables(spark, base_dir)
    return adjusted.rater_adjusted_movie_scores(t.ratings, t.movies)


def movies_liked_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten movies most often liked by those who like a movie."""
    t = Tables(spark, base_dir)
    return cooccurrence.movies_liked_together(t.ratings, t.movies)


def compound_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and lift of neighbouring review tokens."""
    t = Tables(spark, base_dir)
    return cooccurrence.compound_word_counts(t.reviews, t.stopwords)


def distinctive_category_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five words most characteristic of each category."""
    return reviews.distinctive_category_words(reviews.category_word_counts(_tokens(Tables(spark, base_dir))))


def recommend_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unrated movies for every rater, by predicted rating."""
    t = Tables(spark, base_dir)
    return recommend.recommend_movies(t.ratings, t.movies)


# --------------------------------------------------------------------------- delivered text files


def _unpacked(spark: SparkSession, base_dir: str) -> str:
    """A new folder with the delivered files under their paths."""
    root = work_dir(spark, "delivered")
    write_text_files(Tables(spark, base_dir).table("landing_files"), root)
    return root


def landing_text_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the delivered text files, loaded into typed tables or rejected for a reason."""
    return text_jobs.ingest_text_tree(spark, _unpacked(spark, base_dir), work_dir(spark, "landing-tables"))


def text_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of the movie rating report, written from the delivered rating and movie files alone."""
    root = _unpacked(spark, base_dir)
    inputs = {"rating_lines": [f"{root}/ratings"], "movie_lines": [f"{root}/movies"]}
    return text_jobs.text_file_report(spark, "movie_rating_report", inputs, work_dir(spark, "text-report"))


def movie_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each movie's title and genres over the dated deliveries, kept as a stored table."""
    root = state_dir(spark, "movie-history")
    lines = text_jobs.read_landing_tree(spark, _unpacked(spark, base_dir)).where("source = 'movies'")
    catalogue.load_movie_deliveries(spark, root, lines)
    return catalogue.read_movie_history(spark, root)


# --------------------------------------------------------------------------- catalogue, campaigns, search and predictions


def merge_movie_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies listed under several ids or spellings as one, rated over all their ids."""
    t = Tables(spark, base_dir)
    return catalogue.merge_movie_listings(t.movies, t.ratings)


def rating_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which a movie draws at least three times its usual raters."""
    t = Tables(spark, base_dir)
    return surges.rating_surges(t.ratings, t.movies)


def rater_attribute_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users each set of rater attributes singles out."""
    return quality.rater_attribute_risk(Tables(spark, base_dir).users)


def search_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best reviews for each of three searches, answered from a newly written word index."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "review-index")
    search.write_review_index(t.reviews, t.stopwords, root)
    return search.search_reviews(spark, root)


def guess_missing_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likelier sentiment of every review that nobody labelled."""
    t = Tables(spark, base_dir)
    return sentiment.guess_missing_sentiment(t.reviews, t.stopwords)


def backtest_rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly errors of three predictions of the latest year's ratings, learnt from earlier ones."""
    return backtest.backtest_rating_predictions(Tables(spark, base_dir).ratings)


def find_voting_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of raters who keep giving the same ratings to the same movies in the same weeks."""
    return rings.find_voting_rings(Tables(spark, base_dir).ratings)
