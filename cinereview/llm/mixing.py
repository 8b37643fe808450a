"""Mixing the sources of a corpus to target weights, in words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.llm.components import put_back, set_apart
from cinereview.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
#: The sources' weights in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source, and so no document, is taken more often than this.
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: columns source, source_size and target; one row per source.

    sizes has source and size. Sources get weights in code point order, null
    last, and share the total of all sizes. A target stops at most_epochs times its
    source's size; what is above is shared among the others by weight until
    none is above. In order of size per weight the capped sources come first,
    so one pass over running sums finds the level that the others share.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", most_epochs * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_level), F.lit(0))
    sources = sources.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0))))
    # Levels rise while sources are capped and fall after that: the first source that isn't capped has the highest.
    level = F.max("level").over(everything)
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """docs with the columns size, source_size, target and taken: how many words of each document the mix takes.

    docs needs doc_id, text and source; size is the text's number of words.
    Each source is put into a random order that reruns repeat. It is taken
    whole as often as its target allows; the rest is cut from the order's
    start at exactly the remaining words, which may take only the first words
    of one document. Null and empty texts have size 0 and give nothing. Rows
    that repeat a doc_id are documents of their own.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(sized, weights, most_epochs).withColumnRenamed("source", "_source")
    placed = running_total(sized, "source", "size", ["doc_id", "size"], seed)
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return placed.withColumn("taken", taken.cast("long")).drop("before")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    return mixed(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; one taken in part stays if that is at least half of it.

    Documents without words stay once: they change no source's share.
    """
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    mix = mixed(set_apart(docs, "doc_id", "text", "source")).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return put_back(mix, docs)
