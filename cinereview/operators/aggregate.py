"""Aggregation building blocks.

All are ``groupBy().agg()`` plans, so Spark runs a partial aggregate inside
each task before the shuffle: a hot key (one movie holding a tenth of all
ratings, a very common word) is reduced to one row per task before it moves.
Exact distinct counts shuffle on (key, id), which spreads a hot key over many
tasks as well.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_and_count(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str = "rating",
    mean_name: str = "avg_rating",
    count_name: str = "total_ratings",
) -> DataFrame:
    """Per key: unrounded mean of ``value`` and the number of rows."""
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(
        F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name)
    )


def sum_and_count(
    df: DataFrame, keys: str | Sequence[str], value: str = "rating", prefix: str = ""
) -> DataFrame:
    """Per key: sum of ``value`` and row count, the mergeable form of a mean.

    Pre-aggregating to this form before a join keeps the join at one row per
    key instead of one row per input row.
    """
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(
        F.sum(value).alias(f"{prefix}sum"), F.count(F.lit(1)).alias(f"{prefix}count")
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is zero or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d)


def segment_means(
    df: DataFrame,
    keys: str | Sequence[str],
    segments: Mapping[str, Column],
    value: str = "rating",
    with_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pivoted means: one ``avg(when(segment, value))`` column per named segment.

    One pass and one shuffle, unlike ``pivot`` which plans two. A segment with
    no rows gives null. ``with_counts`` maps a segment name to a count column
    name to also report that segment's row count.
    """
    aggs = [F.avg(F.when(cond, F.col(value))).alias(name) for name, cond in segments.items()]
    for name, count_name in (with_counts or {}).items():
        aggs.append(F.count(F.when(segments[name], F.lit(1))).alias(count_name))
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(*aggs)


def distinct_count(
    df: DataFrame, keys: str | Sequence[str], id_col: str = "id", alias: str = "num_reviews"
) -> DataFrame:
    """Exact number of distinct non-null ``id_col`` values per key; null keys form a group."""
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(
        F.count_distinct(F.col(id_col)).alias(alias)
    )


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key: the values of the row greatest in ``order`` (last one wins)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
