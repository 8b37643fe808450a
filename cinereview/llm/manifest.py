"""A manifest of a dataset: a digest per document, joined step by step into one root.

Whoever holds the root can check any single document with its proof alone. The
digests of a source's documents, in order of doc_id, are joined in runs of 16 until
one is left, the source's subroot; the subroots are joined the same way.

A node's place in its tree is written in base 16. Grouping away one digit after the
other nests runs in runs, up to blocks of 4,096 nodes, so no row grows with a
source. Blocks are the nodes of the next tier. On the way back each block opens
into its documents with their proofs; a join is needed only once per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinereview.llm.components import staged

RUN_BITS = 4
RUN = 1 << RUN_BITS
#: Digits of a node's place within its block, the last one first.
DIGITS = ("ones", "sixteens", "top")
#: Fields that a document's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
EMPTY_PROOF = "cast(array() as array<struct<place: int, others: array<string>>>)"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; null differs from empty.

    A field named in changed is taken from that column instead of its own.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def joined(own: Column, step: Column) -> Column:
        left = F.array_join(F.slice(step["others"], 1, step["place"]), "")
        right = F.array_join(F.slice(step["others"], step["place"] + 1, RUN), "")
        return F.sha2(F.concat(left, own, right), 256)

    return F.aggregate(proof, leaf, joined)


def _placed(leaves: DataFrame) -> DataFrame:
    """leaves with tree (their source's number), place (their rank in it) and size (the tree's leaves).

    Range partitions give the order; only counts per partition and source are summed across them.
    """
    leaves = staged(leaves.repartitionByRange("source", "doc_id", "leaf").withColumn("part", F.spark_partition_id()))
    own = Window.partitionBy("source")
    counts = leaves.groupBy("source", "part").count().select(
        F.col("source").alias("of"),
        "part",
        F.coalesce(F.sum("count").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("count").over(own).alias("size"),
        (F.col("part") == F.min("part").over(own)).cast("long").alias("opens"),
    )
    # One row per partition: how many sources begin before it.
    begun = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("opens").alias("begun")).select("part", F.coalesce(F.sum("begun").over(begun), F.lit(0)).alias("begun"))
    tree = F.col("begun") + F.sum("opens").over(Window.partitionBy("part").orderBy("of")) - 1
    counts = counts.join(F.broadcast(parts), "part").select("of", "part", "before", "size", tree.alias("tree"))
    rank = F.row_number().over(Window.partitionBy("part", "source").orderBy("doc_id", "leaf")) - 1
    ranked = leaves.withColumn("rank", rank).join(counts.withColumnRenamed("part", "_part"), (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("of")))
    return ranked.withColumn("place", F.col("before") + F.col("rank"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, size, place, digest, item) nested into blocks: left counts the tree's blocks, digest joins the block's nodes."""
    digits = [F.shiftright("place", RUN_BITS * i).bitwiseAND(RUN - 1).alias(name) for i, name in enumerate(DIGITS)]
    block = F.shiftright("place", RUN_BITS * len(DIGITS)).alias("block")
    rows = nodes.select("tree", "size", F.col("size").alias("left"), block, *digits, "digest", "item").repartition("tree", "block")
    for i, digit in enumerate(DIGITS):
        run = F.array_sort(F.collect_list(F.struct(digit, "digest", "item")))
        rows = rows.groupBy("tree", "size", "left", "block", *DIGITS[i + 1 :]).agg(run.alias("item"))
        # A tree that is down to one node is finished.
        joined = F.when(F.col("left") > 1, F.sha2(F.array_join("item.digest", ""), 256)).otherwise(F.col("item.digest")[0])
        rows = rows.withColumn("digest", joined).withColumn("left", F.ceil(F.col("left") / RUN))
    return rows


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks and so on, until each tree is one block."""
    tiers = [staged(_blocks(nodes))]
    while (tiers[-1].agg(F.max("left")).first()[0] or 0) > 1:
        nodes = tiers[-1].select("tree", F.col("left").alias("size"), F.col("block").alias("place"), "digest", F.struct("block").alias("item"))
        tiers.append(staged(_blocks(nodes)))
    return tiers


def _opened(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The items of the lowest tier with their proofs, from tops (tree, proof and any other columns)."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    kept = [c for c in tops.columns if c not in ("tree", "proof")]
    for blocks in reversed(tiers):
        rows = blocks.drop("digest", "left").join(above, ["tree", "block"])
        for i in reversed(range(len(DIGITS))):
            rows = rows.select("tree", "size", "proof", *kept, F.col("item.digest").alias("run"), F.posexplode("item").alias("place", "node"))
            others = F.concat(F.slice("run", 1, F.col("place")), F.slice("run", F.col("place") + 2, RUN))
            step = F.array(F.struct("place", others.alias("others")))
            proof = F.when(F.col("size") > RUN**i, F.concat(step, "proof")).otherwise(F.col("proof"))
            rows = rows.select("tree", "size", proof.alias("proof"), *kept, F.col("node.item").alias("item"))
        above = rows.select("tree", "proof", *kept, "item.*")
    return above


def manifest(docs: DataFrame, carried: Column | None = None) -> DataFrame:
    """Every document's leaf digest, its source's subroot, the dataset's root and the document's proof.

    docs needs the columns in FIELDS; others are ignored. Columns: doc_id, leaf,
    subroot, root, proof and carried, the given column of docs (null if none;
    of a type that can be ordered). proof lists, from the leaf up, the document's
    place in its run and the run's other digests. Null sources form one, which comes
    first, as do null ids within a source. Rows that repeat an id are ordered by
    their digests, and equal rows have a proof each. A single document is
    its own root. No documents give no rows.
    """
    carried = F.lit(None).cast("string") if carried is None else carried
    leaves = staged(docs.select("source", "doc_id", leaf_digest().alias("leaf"), carried.alias("carried")))
    item = F.struct("doc_id", "leaf", "carried")
    sources = _tiers(_placed(leaves).select("tree", "size", "place", F.col("leaf").alias("digest"), item.alias("item")))
    subroots = sources[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(sources[-1].count()).cast("long").alias("size"),
                                  F.col("tree").alias("place"), "digest", F.struct(F.col("tree").alias("source"), F.col("digest").alias("subroot")).alias("item"))
    dataset = _tiers(subroots)
    root = dataset[-1].select("tree", F.col("digest").alias("root"), F.expr(EMPTY_PROOF).alias("proof"))
    tops = _opened(dataset, root).select(F.col("source").alias("tree"), "proof", "subroot", "root")
    return _opened(sources, tops).select("doc_id", "leaf", "subroot", "root", "proof", "carried")
