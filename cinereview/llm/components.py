"""Connected components of a graph kept as a table of edges, for grouping linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinereview.session import work_dir


def staged(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the session's shared folder, so that later steps don't recompute them.

    A table read back has a plan of one scan, whatever led to it, and outlives executors.
    """
    path = work_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one struct, so that new columns can't clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the columns of docs, in their order, after set_apart."""
    return rows.select(*[F.col(c) if c in rows.columns and c not in rows.schema["_others"].dataType.names else F.col("_others").getField(c).alias(c) for c in docs.columns])


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: columns id and root, equal roots meaning connected.

    edges has the long columns a and b; direction, repeats and loops don't
    matter. Each round hangs every node on its neighbour of lowest rank and
    carries the edges over to those parents. Ranks are the ids in one round,
    which folds stars around a smallest id at once, and random in the next, which
    shrinks chains of any order by a constant factor. An edge table without
    real edges gives no rows.
    """
    rest = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    parents: list[DataFrame] = []
    while not rest.isEmpty():
        rank_a, rank_b = (F.xxhash64(F.lit(len(parents)), end) if len(parents) % 2 else F.col(end) for end in ("a", "b"))
        both = rest.union(rest.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min_by("b", rank_b).alias("b"))
        parents.append(staged(lowest.select(F.col("a").alias("id"), F.when(rank_b < rank_a, F.col("b")).otherwise(F.col("a")).alias("root"))))
        for end in ("a", "b"):
            rest = rest.join(parents[-1].withColumnRenamed("id", end), end).drop(end).withColumnRenamed("root", end)
        rest = staged(rest.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not parents:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = parents[0]
    for nearer in parents[1:]:
        nearer = nearer.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = found.join(nearer, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return found
