"""Ranking building blocks: per-group top-k and arg-max keeping ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    by: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, ranked 1..k by ``order`` (ties cut by the order's tail).

    ``row_number() <= k`` is planned as a WindowGroupLimit on both sides of
    the shuffle, so every task forwards at most k rows per group: a group
    holding a third of all rows never lands whole in one task. Spark applies
    the limit for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); the jobs here use k of 5 to 20.
    """
    keys = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rows_with_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the column's maximum (all ties kept).

    An equi-join against the one-row ungrouped maximum; that side has a proven
    size of one row, so it is broadcast. No rows in, no rows out.
    """
    top = df.agg(F.max(col).alias("_max"))
    return df.join(F.broadcast(top), df[col] == top["_max"], "inner").drop("_max")
