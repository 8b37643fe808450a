"""Join building blocks: size-checked broadcast, title lookup, stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on purpose. Above it the
# join is left to the planner (sort-merge or shuffled hash, with adaptive
# re-planning), so a broadcast never grows with the data.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check runs one small counting job, stopping early once the bound is
    passed. Beyond the bound the frame is returned unmarked and Spark plans a
    shuffled join instead.
    """
    within = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if within else df


def attach_title(stats: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Left lookup of each row's movie title after aggregation.

    A movie id without a movies row gets 'UnknownMovie(<id>)'; a movies row
    with a null title keeps the null. The lookup runs after the aggregate so it
    joins one row per movie, not one per rating. ``movies`` has a unique key,
    so the join never multiplies rows. Returns the key, the title, then the
    other columns of ``stats``.
    """
    titles = movies.select(F.col(key), F.col("title"), F.lit(True).alias("_known"))
    joined = stats.join(titles, on=key, how="left")
    title = F.when(
        F.col("_known").isNull(), F.concat(F.lit("UnknownMovie("), F.col(key).cast("string"), F.lit(")"))
    ).otherwise(F.col("title"))
    rest = [c for c in stats.columns if c not in (key, "title")]
    return joined.select(key, title.alias("title"), *rest)


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, word: str = "word") -> DataFrame:
    """Drop tokens exactly equal to any stop-word value (a left anti join).

    The distinct list is the small side and is broadcast after its size is
    checked; it is a fixed vocabulary, not something that grows with the
    reviews, so every token stays in its own task with no shuffle.
    """
    small = bounded_broadcast(
        stopwords.select(F.col("stopword")).where(F.col("stopword").isNotNull()).distinct()
    )
    return tokens.join(small, tokens[word] == small["stopword"], "left_anti")
