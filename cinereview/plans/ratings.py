"""Rating analytics: means and counts by movie, genre, gender and age band.

Plan shape, chosen for very large rating tables:

* Per-movie statistics aggregate first and look the title up afterwards, so
  the title join sees one row per movie, not one per rating.
* Genre statistics pre-aggregate ratings to (sum, count) per movie before
  joining the genre list; a movie holding a tenth of all ratings is reduced
  inside each task and the join never carries raw ratings.
* Rater-dimension joins (gender, age) join ratings to the one-row-per-user
  table, letting adaptive execution pick broadcast or a skew-aware
  sort-merge join from runtime sizes.

Each ``*_SQL`` constant states the same result as DuckDB SQL over tables of the
same names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinereview.functions.labels import age_band, gender_norm
from cinereview.functions.text import trim_edges
from cinereview.operators.aggregate import mean_and_count, ratio, segment_means, sum_and_count
from cinereview.operators.joins import attach_title
from cinereview.operators.ranking import top_k_per_group

AGE_BAND_COLUMNS = {
    "avg_0_18": "0-18",
    "avg_18_35": "18-35",
    "avg_35_50": "35-50",
    "avg_50_plus": "50+",
}

# Shared SQL pieces for the oracle statements.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
TITLE_SQL = (
    "CASE WHEN m.movie_id IS NULL THEN 'UnknownMovie(' || CAST(s.movie_id AS VARCHAR) || ')' "
    "ELSE m.title END"
)
_MOVIE_GENRES = (
    "SELECT movie_id, " + _TRIM.format(x="g") + " AS genre "
    "FROM (SELECT movie_id, unnest(genres) AS g FROM movies) WHERE g IS NOT NULL"
)
_BAND = (
    "CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' "
    "WHEN age <= 50 THEN '35-50' ELSE '50+' END"
)


# --------------------------------------------------------------------------- dimensions


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and listed genre, each trimmed of edge characters up to U+0020.

    Repeated listings stay repeated; null elements and null or empty lists give
    nothing; case is kept and the empty string is a genre.
    """
    return (
        movies.select("movie_id", F.explode("genres").alias("g"))
        .where(F.col("g").isNotNull())
        .select("movie_id", trim_edges("g").alias("genre"))
    )


MOVIE_GENRES_SQL = _MOVIE_GENRES


def users_age_band(users: DataFrame) -> DataFrame:
    """Every user with an upper-inclusive age band and normalised gender (M, F or null)."""
    return users.select(
        "user_id", "age", age_band("age").alias("age_band"), gender_norm("gender").alias("gender_norm")
    )


USERS_AGE_BAND_SQL = f"""
SELECT user_id, age, CASE WHEN age IS NULL THEN NULL ELSE {_BAND} END AS age_band,
       CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) END AS gender_norm
FROM users
"""


# --------------------------------------------------------------------------- per movie


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of every rated movie, with its title or 'UnknownMovie(<id>)'.

    Every ratings row counts, repeats included; movies without ratings do not appear.
    """
    stats = mean_and_count(ratings, "movie_id")
    return attach_title(stats, movies).select("movie_id", "title", "avg_rating", "total_ratings")


MOVIE_RATING_STATS_SQL = f"""
SELECT s.movie_id, {TITLE_SQL} AS title, s.avg_rating, s.total_ratings
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS total_ratings
      FROM ratings GROUP BY movie_id) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
"""


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The movie with the highest mean among those with at least ``min_ratings`` ratings.

    Ties go to the lowest movie id; no row when none qualifies. The limit is
    planned as a distributed top-1, and the title is looked up for that row only.
    """
    stats = mean_and_count(ratings, "movie_id").where(F.col("total_ratings") >= min_ratings)
    best = stats.orderBy(F.desc("avg_rating"), F.asc("movie_id")).limit(1)
    return attach_title(best, movies).select("movie_id", "title", "avg_rating", "total_ratings")


def top_rated_movie_sql(min_ratings: int = 5) -> str:
    return f"""
SELECT s.movie_id, {TITLE_SQL} AS title, s.avg_rating, s.total_ratings
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS total_ratings
      FROM ratings GROUP BY movie_id HAVING count(*) >= {int(min_ratings)}
      ORDER BY avg_rating DESC, movie_id ASC LIMIT 1) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
"""


TOP_RATED_MOVIE_SQL = top_rated_movie_sql()


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with the most ratings (ties by lower id) and their share of all ratings.

    The share's denominator is a scalar subquery over the ratings, evaluated
    once; the top-k is a distributed ordered limit.
    """
    total = ratings.select(F.count(F.lit(1))).scalar()
    stats = mean_and_count(ratings, "movie_id")
    top = stats.orderBy(F.desc("total_ratings"), F.asc("movie_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_ratings"), F.asc("movie_id")))
    )
    titled = attach_title(ranked, movies)
    return titled.select(
        F.col("rank").cast("int").alias("rank"),
        "movie_id",
        "title",
        "total_ratings",
        "avg_rating",
        (F.col("total_ratings") / total).alias("share"),
    )


def most_rated_movies_sql(k: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY s.total_ratings DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, {TITLE_SQL} AS title, s.total_ratings, s.avg_rating,
       s.total_ratings / (SELECT count(*) FROM ratings) AS share
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS total_ratings
      FROM ratings GROUP BY movie_id ORDER BY total_ratings DESC, movie_id LIMIT {int(k)}) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
"""


MOST_RATED_MOVIES_SQL = most_rated_movies_sql()


def _rated_by_known_users(ratings: DataFrame, users: DataFrame, cols: list[str]) -> DataFrame:
    """Ratings whose user id matches a users row, with the chosen user columns."""
    return ratings.join(users.select("user_id", *cols), on="user_id", how="inner")


def _gender_segments() -> dict:
    """Male and female segments, matching the gender ignoring case."""
    return {
        "male_avg": F.upper(F.col("gender")) == "M",
        "female_avg": F.upper(F.col("gender")) == "F",
    }


def movie_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Each movie's mean rating from male and from female raters (gender ignoring case).

    Only ratings by known users count; a movie rated only by other or null
    genders still gets a row, with both means null.
    """
    rated = _rated_by_known_users(ratings, users, ["gender"])
    stats = segment_means(rated, "movie_id", _gender_segments())
    return attach_title(stats, movies).select("movie_id", "title", "male_avg", "female_avg")


MOVIE_RATING_BY_GENDER_SQL = f"""
SELECT s.movie_id, {TITLE_SQL} AS title, s.male_avg, s.female_avg
FROM (SELECT r.movie_id,
             avg(CASE WHEN upper(u.gender) = 'M' THEN r.rating END) AS male_avg,
             avg(CASE WHEN upper(u.gender) = 'F' THEN r.rating END) AS female_avg
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      GROUP BY r.movie_id) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
"""


def movie_rating_by_age_band(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Each movie's mean rating in four upper-inclusive age bands of its raters.

    Only ratings by users with a known, non-null age count; an empty band is null.
    """
    banded_users = users.where(F.col("age").isNotNull()).select("user_id", age_band("age").alias("band"))
    rated = ratings.join(banded_users, on="user_id", how="inner")
    segments = {name: F.col("band") == label for name, label in AGE_BAND_COLUMNS.items()}
    stats = segment_means(rated, "movie_id", segments)
    return attach_title(stats, movies).select("movie_id", "title", *AGE_BAND_COLUMNS)


MOVIE_RATING_BY_AGE_BAND_SQL = f"""
SELECT s.movie_id, {TITLE_SQL} AS title, s.avg_0_18, s.avg_18_35, s.avg_35_50, s.avg_50_plus
FROM (SELECT r.movie_id,
             avg(CASE WHEN u.age <= 18 THEN r.rating END) AS avg_0_18,
             avg(CASE WHEN u.age > 18 AND u.age <= 35 THEN r.rating END) AS avg_18_35,
             avg(CASE WHEN u.age > 35 AND u.age <= 50 THEN r.rating END) AS avg_35_50,
             avg(CASE WHEN u.age > 50 THEN r.rating END) AS avg_50_plus
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      WHERE u.age IS NOT NULL
      GROUP BY r.movie_id) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
"""


def movie_gender_gap(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_each: int = 20
) -> DataFrame:
    """Movies with at least ``min_each`` male and female ratings, and male minus female mean."""
    rated = _rated_by_known_users(ratings, users, ["gender"])
    stats = segment_means(
        rated, "movie_id", _gender_segments(), with_counts={"male_avg": "male_count", "female_avg": "female_count"}
    ).where((F.col("male_count") >= min_each) & (F.col("female_count") >= min_each))
    return attach_title(stats, movies).select(
        "movie_id", "title", "male_avg", "female_avg", "male_count", "female_count",
        (F.col("male_avg") - F.col("female_avg")).alias("gap"),
    )


def movie_gender_gap_sql(min_each: int = 20) -> str:
    return f"""
SELECT s.movie_id, {TITLE_SQL} AS title, s.male_avg, s.female_avg, s.male_count, s.female_count,
       s.male_avg - s.female_avg AS gap
FROM (SELECT r.movie_id,
             avg(CASE WHEN upper(u.gender) = 'M' THEN r.rating END) AS male_avg,
             avg(CASE WHEN upper(u.gender) = 'F' THEN r.rating END) AS female_avg,
             count(CASE WHEN upper(u.gender) = 'M' THEN 1 END) AS male_count,
             count(CASE WHEN upper(u.gender) = 'F' THEN 1 END) AS female_count
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      GROUP BY r.movie_id) s
LEFT JOIN movies m ON s.movie_id = m.movie_id
WHERE s.male_count >= {int(min_each)} AND s.female_count >= {int(min_each)}
"""


MOVIE_GENDER_GAP_SQL = movie_gender_gap_sql()


# --------------------------------------------------------------------------- per genre


def _per_movie_genre(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach each listed genre to per-movie aggregates (ratings of unknown movies drop out)."""
    return per_movie.join(movie_genres(movies), on="movie_id", how="inner")


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per genre; a rating counts once per listing of its movie's genres.

    The mean is weighted by rating, not a mean of movie means. Ratings are
    first reduced to (sum, count) per movie, then joined to the genre list.
    """
    per_movie = sum_and_count(ratings, "movie_id")
    g = _per_movie_genre(per_movie, movies).groupBy("genre").agg(
        F.sum("sum").alias("s"), F.sum("count").alias("total_ratings")
    )
    return g.select("genre", ratio("s", "total_ratings").alias("avg_rating"), "total_ratings")


GENRE_RATING_STATS_SQL = f"""
WITH mg AS ({_MOVIE_GENRES})
SELECT mg.genre, avg(r.rating) AS avg_rating, count(*) AS total_ratings
FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
GROUP BY mg.genre
"""


def genre_rating_share(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre statistics plus each genre's share of all genre-counted ratings and its rated movies."""
    per_movie = sum_and_count(ratings, "movie_id")
    g = _per_movie_genre(per_movie, movies).groupBy("genre").agg(
        F.sum("sum").alias("s"),
        F.sum("count").alias("total_ratings"),
        F.count_distinct("movie_id").alias("distinct_movies"),
    )
    all_counted = g.select(F.sum("total_ratings")).scalar()
    return g.select(
        "genre",
        ratio("s", "total_ratings").alias("avg_rating"),
        "total_ratings",
        (F.col("total_ratings") / all_counted).alias("share"),
        "distinct_movies",
    )


GENRE_RATING_SHARE_SQL = f"""
WITH mg AS ({_MOVIE_GENRES}),
g AS (SELECT mg.genre, avg(r.rating) AS avg_rating, count(*) AS total_ratings,
             count(DISTINCT r.movie_id) AS distinct_movies
      FROM ratings r JOIN mg ON r.movie_id = mg.movie_id GROUP BY mg.genre)
SELECT genre, avg_rating, total_ratings,
       total_ratings / (SELECT sum(total_ratings) FROM g) AS share, distinct_movies
FROM g
"""


def genre_rating_by_gender(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per genre: male and female means and counts, over ratings by known users."""
    rated = _rated_by_known_users(ratings, users, ["gender"])
    g = F.upper(F.col("gender"))
    per_movie = rated.groupBy("movie_id").agg(
        F.sum(F.when(g == "M", F.col("rating"))).alias("m_sum"),
        F.count(F.when(g == "M", F.lit(1))).alias("m_n"),
        F.sum(F.when(g == "F", F.col("rating"))).alias("f_sum"),
        F.count(F.when(g == "F", F.lit(1))).alias("f_n"),
    )
    out = _per_movie_genre(per_movie, movies).groupBy("genre").agg(
        F.sum("m_sum").alias("m_sum"), F.sum("m_n").alias("male_count"),
        F.sum("f_sum").alias("f_sum"), F.sum("f_n").alias("female_count"),
    )
    return out.select(
        "genre",
        ratio("m_sum", "male_count").alias("male_avg"),
        ratio("f_sum", "female_count").alias("female_avg"),
        "male_count",
        "female_count",
    )


GENRE_RATING_BY_GENDER_SQL = f"""
WITH mg AS ({_MOVIE_GENRES})
SELECT mg.genre,
       avg(CASE WHEN upper(u.gender) = 'M' THEN r.rating END) AS male_avg,
       avg(CASE WHEN upper(u.gender) = 'F' THEN r.rating END) AS female_avg,
       count(CASE WHEN upper(u.gender) = 'M' THEN 1 END) AS male_count,
       count(CASE WHEN upper(u.gender) = 'F' THEN 1 END) AS female_count
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN mg ON r.movie_id = mg.movie_id
GROUP BY mg.genre
"""


def genre_rating_by_age_band(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per genre and rater age band (users with a non-null age only)."""
    banded_users = users.where(F.col("age").isNotNull()).select("user_id", age_band("age").alias("age_band"))
    rated = ratings.join(banded_users, on="user_id", how="inner")
    per_movie = sum_and_count(rated, ["movie_id", "age_band"])
    out = _per_movie_genre(per_movie, movies).groupBy("genre", "age_band").agg(
        F.sum("sum").alias("s"), F.sum("count").alias("total_ratings")
    )
    return out.select("genre", "age_band", ratio("s", "total_ratings").alias("avg_rating"), "total_ratings")


GENRE_RATING_BY_AGE_BAND_SQL = f"""
WITH mg AS ({_MOVIE_GENRES})
SELECT mg.genre, {_BAND} AS age_band, avg(r.rating) AS avg_rating, count(*) AS total_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN mg ON r.movie_id = mg.movie_id
WHERE u.age IS NOT NULL
GROUP BY 1, 2
"""


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """The ``k`` highest-rated movies of each genre among movies with ``min_ratings`` ratings.

    A movie belongs once to each distinct trimmed genre it lists. Ties go to
    more ratings, then lower movie id.
    """
    stats = mean_and_count(ratings, "movie_id").where(F.col("total_ratings") >= min_ratings)
    member = movie_genres(movies).distinct()
    ranked = top_k_per_group(
        stats.join(member, on="movie_id", how="inner"),
        "genre",
        [F.desc("avg_rating"), F.desc("total_ratings"), F.asc("movie_id")],
        k,
    )
    return ranked.join(movies.select("movie_id", "title"), on="movie_id", how="left").select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating", "total_ratings"
    )


def top_movies_per_genre_sql(k: int = 10, min_ratings: int = 5) -> str:
    return f"""
WITH mg AS (SELECT DISTINCT movie_id, genre FROM ({_MOVIE_GENRES})),
s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS total_ratings
      FROM ratings GROUP BY movie_id HAVING count(*) >= {int(min_ratings)}),
r AS (SELECT mg.genre, s.*, row_number() OVER (PARTITION BY mg.genre
             ORDER BY s.avg_rating DESC, s.total_ratings DESC, s.movie_id) AS rank
      FROM s JOIN mg ON s.movie_id = mg.movie_id)
SELECT r.genre, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.avg_rating, r.total_ratings
FROM r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rank <= {int(k)}
"""


TOP_MOVIES_PER_GENRE_SQL = top_movies_per_genre_sql()


# --------------------------------------------------------------------------- per rater


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per non-null user: ratings, distinct movies, mean rating, first and last timestamp.

    Ratings are first reduced to one row per (user, movie) with its count, sum
    and time range, then to one row per user, where each remaining row is one
    distinct movie. Two plain aggregations replace a distinct count, and the
    first shuffle spreads a very active rater over many tasks by movie.
    """
    per_pair = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("s"),
            F.min("ts").alias("lo"),
            F.max("ts").alias("hi"),
        )
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("total_ratings"),
        F.count(F.lit(1)).alias("distinct_movies"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS total_ratings, count(DISTINCT movie_id) AS distinct_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def rater_segment_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per (gender, age band) segment of raters, over all movies.

    Gender is 'M', 'F' or 'other'; the band is 'unknown' for a null age.
    Ratings are reduced to (sum, count) per user before the user join, so the
    join carries one row per rater.
    """
    per_user = sum_and_count(ratings.where(F.col("user_id").isNotNull()), "user_id")
    seg = users.select(
        "user_id",
        F.coalesce(gender_norm("gender"), F.lit("other")).alias("gender"),
        age_band("age", unknown="unknown").alias("age_band"),
    )
    out = per_user.join(seg, on="user_id", how="inner").groupBy("gender", "age_band").agg(
        F.sum("sum").alias("s"), F.sum("count").alias("total_ratings")
    )
    return out.select("gender", "age_band", ratio("s", "total_ratings").alias("avg_rating"), "total_ratings")


RATER_SEGMENT_STATS_SQL = f"""
SELECT CASE WHEN upper(u.gender) IN ('M', 'F') THEN upper(u.gender) ELSE 'other' END AS gender,
       CASE WHEN u.age IS NULL THEN 'unknown' ELSE {_BAND} END AS age_band,
       avg(r.rating) AS avg_rating, count(*) AS total_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
GROUP BY 1, 2
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value and their share of all ratings."""
    total = ratings.select(F.count(F.lit(1))).scalar()
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("total_ratings")).select(
        "rating", "total_ratings", (F.col("total_ratings") / total).alias("share")
    )


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS total_ratings, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


# --------------------------------------------------------------------------- over time


def utc_month(ts: str = "ts"):
    """First day of the UTC calendar month of epoch seconds, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int")), "month")


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC month of the rating time: rating count and mean.

    Rows with a null time are left out; repeats count. Follows how a title is
    received over time, partially aggregated per (movie, month).
    """
    return (
        ratings.where(F.col("ts").isNotNull())
        .groupBy("movie_id", utc_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    )


MOVIE_RATING_TREND_SQL = """
SELECT movie_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS total_ratings, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def utc_year(ts: str = "ts"):
    """The UTC calendar year of epoch seconds, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int")))


def genre_rating_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and UTC year of the rating time: rating count and mean.

    Genres count as in ``genre_rating_stats`` (a genre listed twice counts
    twice; ratings of unknown movies drop out); rows with a null time are left
    out. Ratings are reduced to (sum, count) per (movie, year) before the genre
    join.
    """
    timed = ratings.where(F.col("ts").isNotNull()).withColumn("year", utc_year())
    per_movie = sum_and_count(timed, ["movie_id", "year"])
    out = _per_movie_genre(per_movie, movies).groupBy("genre", "year").agg(
        F.sum("sum").alias("s"), F.sum("count").alias("total_ratings")
    )
    return out.select("genre", "year", "total_ratings", ratio("s", "total_ratings").alias("avg_rating"))


GENRE_RATING_TREND_SQL = f"""
WITH mg AS ({_MOVIE_GENRES})
SELECT mg.genre, CAST(year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS total_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
WHERE r.ts IS NOT NULL
GROUP BY 1, 2
"""


def rater_retention(ratings: DataFrame) -> DataFrame:
    """For each month's new raters, how many rate in it and in each later month.

    A rater is new in the UTC month of their first rating. Ratings without user_id
    or time are left out. Ratings become one row per rater and month before
    anything else, so a busy rater costs no more than one row a month.
    """
    seen = ratings.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", utc_month().alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = seen.withColumn("cohort_month", cohort).groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("raters"))
    # Everyone in a cohort rates in its first month, which is therefore its largest.
    share = F.col("raters") / F.max("raters").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_later", "raters", share.alias("share"))


RATER_RETENTION_SQL = """
WITH seen AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month
    FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (SELECT user_id, min(month) AS cohort_month FROM seen GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS raters, count(*) / size AS share
FROM seen JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, size
"""
