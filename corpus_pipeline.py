"""A training corpus from raw documents: judged, cleaned of repeats, mixed and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinereview.llm.components import staged
from cinereview.llm.mixing import mix_sources
from cinereview.llm.near_duplicates import keep_one_per_group
from cinereview.llm.packing import pack
from cinereview.llm.quality import keep_accepted
from cinereview.llm.repeated_lines import remove_repeated_lines

#: Each stage takes (spark, docs, sf_dir) and gives the next one its documents.
STAGES = [
    ("quality classifier", keep_accepted),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_per_group),
    ("mix of sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences from the documents of a table folder; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
