"""Approximate counts for very large inputs.

Distinct counts use theta sketches (``theta_sketch_agg``) with 2^14 nominal
entries. A sketch keeps the exact hashes of its values until it holds that
many, so every group with fewer distinct values is counted exactly; above
that it keeps a fixed-size sample of hashes, with a relative standard error
of about 0.8%. Sketches are built per task and merged, so no (key, id) pair is
shuffled and a group holding a third of all rows costs one bounded sketch per
task, in one pass.

Frequent words need each reported count within 1% of the truth at a
threshold around 500. Neither sampling nor a count sketch reaches that error
at that count (a 1% error on 500 is 5 occurrences), so the counts are exact:
a partially aggregated groupBy that shuffles at most one row per word per
task. Exact counts satisfy every bound of the approximate result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinereview.plans.reviews import word_counts

# log2 of the theta sketch's nominal entries: exact below 16,384 distinct values.
LG_NOMINAL_ENTRIES = 14


def approx_distinct(value: str):
    """Estimated number of distinct non-null ``value``s, exact for small counts."""
    # The sketch passes over empty strings, which are values too; a prefix makes them count.
    filled = F.concat(F.lit("="), F.col(value).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(filled, LG_NOMINAL_ENTRIES)).cast("double")


def approx_distinct_per_key(
    df: DataFrame, key: str, value: str, alias: str, extra: dict | None = None
) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key`` (null keys form a group).

    ``extra`` maps output names to further aggregate columns computed in the
    same pass.
    """
    aggs = [approx_distinct(value).alias(alias)]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(key).agg(*aggs)


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: estimated distinct non-null raters and the exact number of ratings."""
    return approx_distinct_per_key(
        ratings, "movie_id", "user_id", "distinct_users", {"total_ratings": F.count(F.lit(1))}
    ).select("movie_id", "distinct_users", "total_ratings")


def approx_reviews_per_category(reviews: DataFrame) -> DataFrame:
    """Per category (null its own group): estimated distinct non-null review ids."""
    return approx_distinct_per_key(reviews, "category", "id", "num_reviews").select("category", "num_reviews")


def approx_frequent_words(tokens: DataFrame, threshold: int = 500) -> DataFrame:
    """Words above ``threshold`` occurrences, most frequent first; the same exact counts as frequent_words.

    Near the threshold no sketch is close enough, and partial aggregation already
    sends one row per word and task.
    """
    return word_counts(tokens).where(F.col("freq") > threshold).orderBy(F.desc("freq"), F.asc("word"))
