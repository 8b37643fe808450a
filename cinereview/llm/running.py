"""Running totals within groups of any size, for ranks and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group is cut into 2**BUCKET_BITS ranges of the random order, each summed on its own.
BUCKET_BITS = 12


def running_total(rows: DataFrame, group: str, value: str, keys: list[str], seed: int = 0) -> DataFrame:
    """rows with the column before: the sum of value over the group's earlier rows in a random order.

    The order follows a hash of seed and the key columns, so a rerun gives the
    same. The hash's leading bits range-partition each group; ranges are
    summed apart and shifted by the totals of the ranges before them, so no
    task needs a whole group. Null groups count as one group.
    """
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), *keys))
    rows = rows.withColumn("_range", F.shiftright("_order", 64 - BUCKET_BITS))
    ahead = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    ranges = ranges.select(F.col(group).alias("_group"), F.col("_range").alias("_shifted"), F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, "_range").orderBy("_order", *keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_shifted"))
    return rows.join(ranges, same).withColumn("before", F.col("_before") + F.col("_shift")).drop("_order", "_range", "_group", "_shifted", "_shift", "_before")
