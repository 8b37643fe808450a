"""Whole report jobs: from landing lines to formatted text outputs.

Each ``*_report`` function takes parsed tables and returns the report rows
with their text ``line``; ``REPORTS`` says how each job's outputs are split
into folders and ordered. ``run_reports`` writes every job into its own new
folder after parsing each landing table once, and refuses to start if any
target folder already exists, so a failed precondition never leaves a
partial overwrite behind.

Numbers in lines are written with exactly two decimals, rounded half-to-even
on the exact binary value, or 'N/A' for a missing mean.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.functions.text import format_2dp
from cinereview.plans import ratings as R
from cinereview.plans import reviews as V
from cinereview.sources import landing
from cinereview.sources.sinks import delimited_line, path_exists, remove_path, write_lines
from cinereview.session import work_dir


@dataclass(frozen=True)
class Parsed:
    """Typed tables parsed from the landing lines, plus the stop-word list."""

    ratings: DataFrame | None
    movies: DataFrame | None
    users: DataFrame | None
    annotations: DataFrame | None
    stopwords: DataFrame | None
    word_counts: DataFrame | None = None

    @classmethod
    def from_landing(
        cls,
        rating_lines: DataFrame | None = None,
        movie_lines: DataFrame | None = None,
        user_lines: DataFrame | None = None,
        review_lines: DataFrame | None = None,
        stopwords: DataFrame | None = None,
    ) -> "Parsed":
        """Parse the given tables; a report needs only its own ``inputs``."""

        def parsed(parse: Callable[[DataFrame], DataFrame], lines: DataFrame | None) -> DataFrame | None:
            return None if lines is None else parse(lines)

        return cls(
            ratings=parsed(landing.parse_rating_lines, rating_lines),
            movies=parsed(landing.parse_movie_lines, movie_lines),
            users=parsed(landing.parse_user_lines, user_lines),
            annotations=parsed(landing.parse_review_lines, review_lines),
            stopwords=stopwords,
        )

    def staged(self, spark: SparkSession, folder: str) -> "Parsed":
        """Write each parsed table once under ``folder`` and read it back.

        Every report then scans typed Parquet instead of re-parsing text, and
        the lineage is cut at a table in shared storage, so a lost executor
        recomputes from the staged files, not from the landing lines.
        """
        out = {}
        for name in ("ratings", "movies", "users", "annotations"):
            path = os.path.join(folder, name)
            getattr(self, name).write.mode("errorifexists").parquet(path)
            out[name] = spark.read.parquet(path)
        staged = Parsed(stopwords=self.stopwords, **out)
        # Four outputs count words; tokenise and count once for all of them.
        path = os.path.join(folder, "word_counts")
        _word_counts(staged).write.mode("errorifexists").parquet(path)
        return Parsed(stopwords=self.stopwords, word_counts=spark.read.parquet(path), **out)


def _title_line(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


# --------------------------------------------------------------------------- rating reports


def movie_rating_report(p: Parsed) -> DataFrame:
    """Each rated movie's mean and count as 'title<TAB>AverageRating: x (TotalRatings: n)'."""
    stats = R.movie_rating_stats(p.ratings, p.movies.select("movie_id", "title"))
    return stats.withColumn(
        "line",
        _title_line(
            F.col("title"), "\tAverageRating: ", format_2dp("avg_rating"),
            " (TotalRatings: ", F.col("total_ratings").cast("string"), ")",
        ),
    )


def top_rated_movie_report(p: Parsed, min_ratings: int = 5) -> DataFrame:
    """The best-rated movie with at least ``min_ratings`` ratings, as one sentence."""
    best = R.top_rated_movie(p.ratings, p.movies.select("movie_id", "title"), min_ratings)
    return best.withColumn(
        "line",
        _title_line(
            F.col("title"), " is the highest rated movie with an average rating of ",
            format_2dp("avg_rating"), f" among movies with at least {int(min_ratings)} ratings.",
        ),
    )


def genre_rating_report(p: Parsed) -> DataFrame:
    """Mean and count per genre as 'genre<TAB>AverageRating: x (TotalRatings: n)'."""
    stats = R.genre_rating_stats(p.ratings, p.movies.select("movie_id", "genres"))
    return stats.withColumn(
        "line",
        _title_line(
            F.col("genre"), "\tAverageRating: ", format_2dp("avg_rating"),
            " (TotalRatings: ", F.col("total_ratings").cast("string"), ")",
        ),
    )


def gender_rating_report(p: Parsed) -> DataFrame:
    """Male and female means per movie as 'title<TAB>Male_Avg: x, Female_Avg: y'.

    Only ratings whose user has a gender in the parsed users count.
    """
    users = p.users.where(F.col("gender").isNotNull()).select("user_id", "gender")
    stats = R.movie_rating_by_gender(p.ratings, users, p.movies.select("movie_id", "title"))
    return stats.withColumn(
        "line",
        _title_line(
            F.col("title"), "\tMale_Avg: ", format_2dp("male_avg"), ", Female_Avg: ", format_2dp("female_avg")
        ),
    )


def age_band_rating_report(p: Parsed) -> DataFrame:
    """Per movie: '[0-18: a, 18-35: b, 35-50: c, 50+: d]' means of its raters' age bands."""
    stats = R.movie_rating_by_age_band(p.ratings, p.users.select("user_id", "age"), p.movies.select("movie_id", "title"))
    return stats.withColumn(
        "line",
        _title_line(
            F.col("title"), "\t[0-18: ", format_2dp("avg_0_18"), ", 18-35: ", format_2dp("avg_18_35"),
            ", 35-50: ", format_2dp("avg_35_50"), ", 50+: ", format_2dp("avg_50_plus"), "]",
        ),
    )


# --------------------------------------------------------------------------- review reports


#: Sums the staged counts where a word job would count tokens.
_COUNTED = "sum(freq)"


def _word_counts(p: Parsed) -> DataFrame:
    if p.word_counts is not None:
        return p.word_counts
    return V.labelled_word_counts(V.review_tokens(p.annotations, p.stopwords))


def review_token_export(p: Parsed) -> DataFrame:
    """Every kept word occurrence as 'id;word;category;aspect;sentiment' (null as empty)."""
    cols = ["id", "word", "category", "aspect", "sentiment"]
    return V.review_tokens(p.annotations, p.stopwords).withColumn("line", delimited_line(cols))


def review_word_label_report(p: Parsed, threshold: int = 500) -> DataFrame:
    """Three outputs: frequent words, distinct reviews per category and per aspect, as 'label;n'."""
    words = V.frequent_words(_word_counts(p), threshold, _COUNTED).select(
        F.lit("words").alias("output"), F.col("word").alias("label"), F.col("freq").alias("n")
    )
    cats = V.distinct_count(p.annotations, "category").select(
        F.lit("category").alias("output"), F.col("category").alias("label"), F.col("num_reviews").alias("n")
    )
    aspects = V.distinct_count(p.annotations, "aspect").select(
        F.lit("aspect").alias("output"), F.col("aspect").alias("label"), F.col("num_reviews").alias("n")
    )
    out = words.unionByName(cats).unionByName(aspects)
    return out.withColumn("line", delimited_line(["label", "n"]))


def aspect_extremes_report(p: Parsed) -> DataFrame:
    """Two outputs: aspects tied for most distinct negative, and positive, reviews, as 'aspect;n'."""
    neg = V.most_negative_aspect(p.annotations).select(
        F.lit("negative").alias("output"), "aspect", F.col("negative_count").alias("n")
    )
    pos = V.most_positive_aspect(p.annotations).select(
        F.lit("positive").alias("output"), "aspect", F.col("positive_count").alias("n")
    )
    return neg.unionByName(pos).withColumn("line", delimited_line(["aspect", "n"]))


def sentiment_top_words_report(p: Parsed, k: int = 5) -> DataFrame:
    """Two outputs: top words per category in positive and in negative rows, as 'category;word;freq'."""
    pos, neg = (
        V.top_words(_word_counts(p), ["category"], k, sentiment, _COUNTED).withColumn("output", F.lit(sentiment))
        for sentiment in ("positive", "negative")
    )
    return pos.unionByName(neg).withColumn("line", delimited_line(["category", "word", "freq"]))


def category_top_words_report(p: Parsed, k: int = 5) -> DataFrame:
    """Top words per category over all rows, as 'category;word;freq'."""
    top = V.top_words(_word_counts(p), ["category"], k, occurrences=_COUNTED)
    return top.withColumn("line", delimited_line(["category", "word", "freq"]))


# --------------------------------------------------------------------------- layout and run


@dataclass(frozen=True)
class Report:
    build: Callable[[Parsed], DataFrame]
    columns: tuple[str, ...]
    # output value -> write order; a single-output job uses the key "".
    outputs: dict[str, Callable[[], list[Column]]]
    # Tables it reads, by their names in Parsed.from_landing.
    inputs: tuple[str, ...]


_RATED = ("rating_lines", "movie_lines")
_RATED_BY = (*_RATED, "user_lines")
_REVIEWED = ("review_lines", "stopwords")


def _by_movie() -> list[Column]:
    return [F.asc("movie_id")]


def _by_n_label(label: str) -> Callable[[], list[Column]]:
    return lambda: [F.desc("n"), F.asc_nulls_last(label)]


def _by_category_rank() -> list[Column]:
    return [F.asc_nulls_last("category"), F.asc("rank")]


REPORTS: dict[str, Report] = {
    "movie_rating_report": Report(
        movie_rating_report, ("movie_id", "title", "avg_rating", "total_ratings", "line"), {"": _by_movie}, _RATED
    ),
    "top_rated_movie_report": Report(
        top_rated_movie_report, ("movie_id", "title", "avg_rating", "total_ratings", "line"), {"": _by_movie}, _RATED
    ),
    "genre_rating_report": Report(
        genre_rating_report, ("genre", "avg_rating", "total_ratings", "line"), {"": lambda: [F.asc("genre")]}, _RATED
    ),
    "gender_rating_report": Report(
        gender_rating_report, ("movie_id", "title", "male_avg", "female_avg", "line"), {"": _by_movie}, _RATED_BY
    ),
    "age_band_rating_report": Report(
        age_band_rating_report,
        ("movie_id", "title", "avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus", "line"),
        {"": _by_movie},
        _RATED_BY,
    ),
    "review_token_export": Report(
        review_token_export, ("id", "word", "category", "aspect", "sentiment", "line"), {"": lambda: []}, _REVIEWED
    ),
    "review_word_label_report": Report(
        review_word_label_report,
        ("output", "label", "n", "line"),
        {"words": _by_n_label("label"), "category": _by_n_label("label"), "aspect": _by_n_label("label")},
        _REVIEWED,
    ),
    "aspect_extremes_report": Report(
        aspect_extremes_report,
        ("output", "aspect", "n", "line"),
        {"negative": _by_n_label("aspect"), "positive": _by_n_label("aspect")},
        ("review_lines",),
    ),
    "sentiment_top_words_report": Report(
        sentiment_top_words_report,
        ("output", "category", "word", "freq", "line"),
        {"positive": _by_category_rank, "negative": _by_category_rank},
        _REVIEWED,
    ),
    "category_top_words_report": Report(
        category_top_words_report, ("category", "word", "freq", "line"), {"": _by_category_rank}, _REVIEWED
    ),
}


def report_rows(name: str, p: Parsed) -> DataFrame:
    """The rows of one report job, with its documented columns."""
    spec = REPORTS[name]
    return spec.build(p).select(*spec.columns)


def _target(out_root: str, job: str, output: str) -> str:
    return os.path.join(out_root, job, output) if output else os.path.join(out_root, job)


def _new_targets(spark: SparkSession, name: str, out_root: str) -> dict[str, str]:
    """Target folder of each of a job's outputs; fail if any exists."""
    targets = {o: _target(out_root, name, o) for o in REPORTS[name].outputs}
    taken = [t for t in targets.values() if path_exists(spark, t)]
    if taken:
        raise FileExistsError(f"output folder already exists: {taken[0]}")
    return targets


def _write_outputs(name: str, rows: DataFrame, targets: dict[str, str]) -> None:
    for output, order in REPORTS[name].outputs.items():
        part = rows.where(F.col("output") == output) if output else rows
        write_lines(part, targets[output], order())


def write_report(spark: SparkSession, name: str, p: Parsed, out_root: str) -> dict[str, str]:
    """Write one job's outputs under ``out_root/<job>[/<output>]``; fail if any target exists."""
    targets = _new_targets(spark, name, out_root)
    _write_outputs(name, REPORTS[name].build(p), targets)
    return targets


def run_report(spark: SparkSession, name: str, p: Parsed, out_root: str) -> DataFrame:
    """Write one job's outputs like ``write_report`` and return its rows, output by output, each in its written order.

    The rows are computed once, into a table under the shared checkpoint folder.
    """
    spec = REPORTS[name]
    targets = _new_targets(spark, name, out_root)
    staging = work_dir(spark, f"{name}-rows")
    spec.build(p).write.parquet(staging)
    rows = spark.read.parquet(staging)
    _write_outputs(name, rows, targets)
    order = next(iter(spec.outputs.values()))()
    if "" not in spec.outputs:
        order = [F.array_position(F.array(*map(F.lit, spec.outputs)), F.col("output")), *order]
    return (rows.orderBy(*order) if order else rows).select(*spec.columns)


def run_reports(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    review_lines: DataFrame,
    stopwords: DataFrame,
    out_root: str,
    jobs: list[str] | None = None,
) -> DataFrame:
    """Run every report job into its own new folder and summarise what was written.

    All targets are checked before anything is written, each landing table is
    parsed once into staged Parquet under the shared checkpoint folder, and the
    returned (job, output, rows) rows count the lines actually written.
    """
    names = jobs or list(REPORTS)
    targets = {(n, o): _target(out_root, n, o) for n in names for o in REPORTS[n].outputs}
    taken = [t for t in targets.values() if path_exists(spark, t)]
    if taken:
        raise FileExistsError(f"output folder already exists: {taken[0]}")
    parsed = Parsed.from_landing(rating_lines, movie_lines, user_lines, review_lines, stopwords)
    staging = work_dir(spark, "report-staging")
    try:
        staged = parsed.staged(spark, staging)
        for n in names:
            write_report(spark, n, staged, out_root)
    finally:
        # The staging folder was created by this run; nothing outside it is touched.
        remove_path(spark, staging)
    return written_line_counts(spark, targets)


def written_line_counts(spark: SparkSession, targets: dict[tuple[str, str], str]) -> DataFrame:
    """(job, output, rows): lines actually written to each target folder, counted in one job.

    Each folder's lines are tagged with their job and output and the scans are
    unioned, so one grouped count covers every output; an output with no lines
    reports 0.
    """
    names = spark.createDataFrame(list(targets), "job string, output string")
    scans = [
        spark.read.text(path).select(F.lit(job).alias("job"), F.lit(output).alias("output"))
        for (job, output), path in targets.items()
    ]
    counts = reduce(DataFrame.unionByName, scans).groupBy("job", "output").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, ["job", "output"], "left").select(
        "job", "output", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows")
    )


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements for the report rows over the landing tables: the parsed
# tables are CTEs that shadow the typed table names used by the query SQL.


def _x2(col: str) -> str:
    return f"coalesce(printf('%.2f', {col}), 'N/A')"


_RATING_CTES = (
    f"WITH ratings AS ({landing.PARSE_RATING_LINES_SQL}), movies AS ({landing.PARSE_MOVIE_LINES_SQL}), "
    f"parsed_users AS ({landing.PARSE_USER_LINES_SQL})"
)
_REVIEW_CTES = f"WITH reviews AS ({landing.PARSE_REVIEW_LINES_SQL})"

MOVIE_RATING_REPORT_SQL = f"""{_RATING_CTES}
SELECT movie_id, title, avg_rating, total_ratings,
       title || chr(9) || 'AverageRating: ' || {_x2('avg_rating')}
             || ' (TotalRatings: ' || CAST(total_ratings AS VARCHAR) || ')' AS line
FROM ({R.MOVIE_RATING_STATS_SQL})
"""

TOP_RATED_MOVIE_REPORT_SQL = f"""{_RATING_CTES}
SELECT movie_id, title, avg_rating, total_ratings,
       title || ' is the highest rated movie with an average rating of ' || {_x2('avg_rating')}
             || ' among movies with at least 5 ratings.' AS line
FROM ({R.TOP_RATED_MOVIE_SQL})
"""

GENRE_RATING_REPORT_SQL = f"""{_RATING_CTES}
SELECT genre, avg_rating, total_ratings,
       genre || chr(9) || 'AverageRating: ' || {_x2('avg_rating')}
             || ' (TotalRatings: ' || CAST(total_ratings AS VARCHAR) || ')' AS line
FROM ({R.GENRE_RATING_STATS_SQL})
"""

GENDER_RATING_REPORT_SQL = f"""{_RATING_CTES}, users AS (SELECT * FROM parsed_users WHERE gender IS NOT NULL)
SELECT movie_id, title, male_avg, female_avg,
       title || chr(9) || 'Male_Avg: ' || {_x2('male_avg')} || ', Female_Avg: ' || {_x2('female_avg')} AS line
FROM ({R.MOVIE_RATING_BY_GENDER_SQL})
"""

AGE_BAND_RATING_REPORT_SQL = f"""{_RATING_CTES}, users AS (SELECT * FROM parsed_users)
SELECT movie_id, title, avg_0_18, avg_18_35, avg_35_50, avg_50_plus,
       title || chr(9) || '[0-18: ' || {_x2('avg_0_18')} || ', 18-35: ' || {_x2('avg_18_35')}
             || ', 35-50: ' || {_x2('avg_35_50')} || ', 50+: ' || {_x2('avg_50_plus')} || ']' AS line
FROM ({R.MOVIE_RATING_BY_AGE_BAND_SQL})
"""


def _semi(cols: list[str]) -> str:
    return " || ';' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)


REVIEW_TOKEN_EXPORT_SQL = f"""{_REVIEW_CTES}
SELECT id, word, category, aspect, sentiment,
       {_semi(['id', 'word', 'category', 'aspect', 'sentiment'])} AS line
FROM ({V.REVIEW_TOKENS_SQL})
"""

REVIEW_WORD_LABEL_REPORT_SQL = f"""{_REVIEW_CTES}
SELECT output, label, n, {_semi(['label', 'n'])} AS line FROM (
  SELECT 'words' AS output, word AS label, freq AS n FROM ({V.FREQUENT_WORDS_SQL})
  UNION ALL SELECT 'category', category, num_reviews FROM ({V.REVIEWS_PER_CATEGORY_SQL})
  UNION ALL SELECT 'aspect', aspect, num_reviews FROM ({V.REVIEWS_PER_ASPECT_SQL}))
"""

ASPECT_EXTREMES_REPORT_SQL = f"""{_REVIEW_CTES}
SELECT output, aspect, n, {_semi(['aspect', 'n'])} AS line FROM (
  SELECT 'negative' AS output, aspect, negative_count AS n FROM ({V.MOST_NEGATIVE_ASPECT_SQL})
  UNION ALL SELECT 'positive', aspect, positive_count FROM ({V.MOST_POSITIVE_ASPECT_SQL}))
"""

SENTIMENT_TOP_WORDS_REPORT_SQL = f"""{_REVIEW_CTES}
SELECT output, category, word, freq, {_semi(['category', 'word', 'freq'])} AS line FROM (
  SELECT 'positive' AS output, category, word, freq FROM ({V.TOP_POSITIVE_WORDS_SQL})
  UNION ALL SELECT 'negative', category, word, freq FROM ({V.TOP_NEGATIVE_WORDS_SQL}))
"""

CATEGORY_TOP_WORDS_REPORT_SQL = f"""{_REVIEW_CTES}
SELECT category, word, freq, {_semi(['category', 'word', 'freq'])} AS line
FROM ({V.TOP_RELATED_WORDS_SQL})
"""

_REPORT_SQL = {
    "movie_rating_report": MOVIE_RATING_REPORT_SQL,
    "top_rated_movie_report": TOP_RATED_MOVIE_REPORT_SQL,
    "genre_rating_report": GENRE_RATING_REPORT_SQL,
    "gender_rating_report": GENDER_RATING_REPORT_SQL,
    "age_band_rating_report": AGE_BAND_RATING_REPORT_SQL,
    "review_token_export": REVIEW_TOKEN_EXPORT_SQL,
    "review_word_label_report": REVIEW_WORD_LABEL_REPORT_SQL,
    "aspect_extremes_report": ASPECT_EXTREMES_REPORT_SQL,
    "sentiment_top_words_report": SENTIMENT_TOP_WORDS_REPORT_SQL,
    "category_top_words_report": CATEGORY_TOP_WORDS_REPORT_SQL,
}


def _count_sql(job: str, output: str) -> str:
    where = f"WHERE output = '{output}'" if output else ""
    return f"SELECT '{job}' AS job, '{output}' AS output, count(*) AS rows FROM ({_REPORT_SQL[job]}) {where}"


NIGHTLY_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    _count_sql(job, output) for job, spec in REPORTS.items() for output in spec.outputs
)
