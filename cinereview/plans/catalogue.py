"""The movie catalogue over time: listings of one movie merged, and every version of its title and genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.functions.text import composed, trim_edges
from cinereview.operators.aggregate import latest_per_key, ratio, sum_and_count
from cinereview.operators.staging import staged
from cinereview.plans.text_jobs import LINE_TABLES_SQL
from cinereview.sources import landing, snapshots

#: A title that ends in its article, perhaps before its year.
ARTICLE_LAST = r"^(.+), (the|an|a)( \([0-9]{4}\))?$"


def plain_title(title: Column | str) -> Column:
    """The form in which two spellings of one title agree; null for null and empty titles.

    Composed, lower case, single spaces, and the article in front: 'River, The (1990)'
    becomes 'the river (1990)'. Year, punctuation and accents are kept.
    """
    spaced = F.trim(F.regexp_replace(F.lower(composed(title)), " +", " "))
    return F.nullif(F.regexp_replace(spaced, ARTICLE_LAST, "$2 $1$3"), F.lit(""))


def merge_movie_listings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie, however many ids and spellings list it, rated over all its ids.

    The lowest id and its title stand for the movie. genres are those of all its
    listings, trimmed, each once; total_ratings counts every rating of its ids. Ratings
    become one row per id before they meet the movies.
    """
    plain = movies.select("movie_id", "title", "genres", plain_title("title").alias("plain"))
    rated = plain.join(sum_and_count(ratings, "movie_id"), "movie_id", "left")
    # A title that agrees with none is a group of its own.
    alone = F.when(F.col("plain").isNull(), F.col("movie_id"))
    merged = rated.groupBy("plain", alone.alias("alone")).agg(
        F.min(F.struct("movie_id", "title")).alias("first"),
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        F.flatten(F.collect_list("genres")).alias("listed"),
        F.sum("sum").alias("sum"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_ratings"),
    )
    genres = F.filter(F.transform("listed", trim_edges), lambda g: g.isNotNull() & (g != ""))
    return merged.select(
        "first.movie_id", "first.title", "movie_ids", F.sort_array(F.array_distinct(genres)).alias("genres"),
        ratio("sum", "total_ratings").alias("avg_rating"), "total_ratings",
    )


MERGE_MOVIE_LISTINGS_SQL = rf"""
WITH spaced AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' ') AS spaced FROM movies
), keyed AS (
    SELECT *, coalesce(nullif(regexp_replace(spaced, '{ARTICLE_LAST}', '\2 \1\3'), ''), chr(1) || movie_id) AS title_key FROM spaced
), rated AS (SELECT k.title_key, r.rating FROM ratings r JOIN keyed k USING (movie_id)),
scores AS (SELECT title_key, avg(rating) AS avg_rating, count(*) AS total_ratings FROM rated GROUP BY title_key),
named AS (
    SELECT title_key, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
    FROM (SELECT title_key, unnest(genres) AS g FROM keyed)
), kinds AS (SELECT title_key, list_sort(list(DISTINCT genre)) AS genres FROM named WHERE genre <> '' GROUP BY title_key),
merged AS (SELECT title_key, min(movie_id) AS movie_id, arg_min(struct_pack(t := title), movie_id).t AS title, list_sort(list(movie_id)) AS movie_ids FROM keyed GROUP BY title_key)
SELECT movie_id, title, movie_ids, coalesce(genres, []) AS genres, avg_rating, coalesce(total_ratings, 0) AS total_ratings
FROM merged LEFT JOIN kinds USING (title_key) LEFT JOIN scores USING (title_key)
"""


# --------------------------------------------------------------------------- versions

STATES = "movie_id long, delivered date, file string, line_no long, title string, genres array<string>, version int, valid_to date"


def _with_versions(states: DataFrame) -> DataFrame:
    """Number the states that differ from the movie's delivery before; the others have no version."""
    by_date = Window.partitionBy("movie_id").orderBy("delivered")
    content = F.struct("title", "genres")
    marked = states.withColumn("begins", ~content.eqNullSafe(F.lag(content).over(by_date)))
    later = by_date.rowsBetween(1, Window.unboundedFollowing)
    return marked.select(
        *states.columns,
        F.when(F.col("begins"), F.sum(F.col("begins").cast("int")).over(by_date)).cast("int").alias("version"),
        F.when(F.col("begins"), F.min(F.when(F.col("begins"), F.col("delivered"))).over(later)).alias("valid_to"),
    )


def load_movie_deliveries(spark: SparkSession, root: str, lines: DataFrame) -> bool:
    """Add movie lines (file, line_no, line) to the history stored at ``root``; whether they changed it.

    A file's second folder is its delivery date; files without one are left out. On one date
    the line latest by (file, line_no) counts. A file's lines are taken never to change.

    The store keeps what every delivery said of a movie, also where it repeats the
    one before. A late delivery thus corrects the versions around it, and
    one that is loaded again changes nothing. Each load that brings news is one new
    snapshot, so a stopped load leaves the history as it was.
    """
    if snapshots.current_version(spark, root) is None:
        snapshots.commit(spark.createDataFrame([], STATES), root)
    stored = snapshots.read_current(spark, root).drop("version", "valid_to")
    date = F.regexp_extract("file", r"^[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    valid = landing.classify_movie_lines(lines).where(F.col("reason").isNull()).withColumn("delivered", date)
    key, order = ["movie_id", "delivered"], ["file", "line_no"]
    rest = [*order, "title", "genres"]
    new = latest_per_key(valid.where(F.col("delivered").isNotNull()), key, order, rest)
    merged = staged(latest_per_key(stored.unionByName(new), key, order, rest))
    if merged.join(stored, [*key, *order], "left_anti").isEmpty():
        return False
    snapshots.commit(_with_versions(merged), root)
    return True


def read_movie_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each movie's title and genres, with the dates between which it was the current one."""
    begun = snapshots.read_current(spark, root).where(F.col("version").isNotNull())
    return begun.select("movie_id", "version", "title", "genres", F.col("delivered").alias("valid_from"), "valid_to")


MOVIE_VERSION_HISTORY_SQL = rf"""{LINE_TABLES_SQL}, dated AS (
    SELECT *, TRY_CAST(regexp_extract(file, '^[^/]+/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS delivered
    FROM ({landing.CLASSIFY_MOVIE_LINES_SQL}) WHERE reason IS NULL
), states AS (
    SELECT * FROM dated WHERE delivered IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, delivered ORDER BY file DESC, line_no DESC) = 1
), begun AS (
    SELECT * FROM states WINDOW by_date AS (PARTITION BY movie_id ORDER BY delivered)
    QUALIFY row_number() OVER by_date = 1 OR title IS DISTINCT FROM lag(title) OVER by_date OR genres IS DISTINCT FROM lag(genres) OVER by_date
)
SELECT movie_id, CAST(row_number() OVER by_date AS INTEGER) AS version, title, genres, delivered AS valid_from, lead(delivered) OVER by_date AS valid_to
FROM begun WINDOW by_date AS (PARTITION BY movie_id ORDER BY delivered)
"""
