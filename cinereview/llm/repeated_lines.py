"""Removing blocks of lines that documents repeat.

Lines are cut into chunks where a rolling hash over the last lines peaks. A
boundary depends on the lines next to it alone, so lines put in or taken out
further up don't move it, and a passage is cut alike in every document. Two
peaks are never next to each other, so every chunk of a longer text has two
lines or more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.llm.components import put_back, set_apart

#: Lines in the rolling hash; chunks have three lines on average.
ROLLING_LINES = 2


def line_chunks(text: str, rolling: int = ROLLING_LINES) -> list[tuple[int, str]]:
    """(number of lines, text) of the text's chunks; joined by line feeds they are the text again.

    Only a text of one line has a chunk of one line.
    """
    lines, chunks, begin, rolled = text.split("\n"), [], 0, 0
    hashes = [zlib.crc32(line.encode("utf-8", "surrogatepass")) for line in lines]
    heights = []
    for i, own in enumerate(hashes):
        # Each step up multiplies a line's part by 31; the line that leaves the window is taken off.
        rolled = rolled * 31 + own - (hashes[i - rolling] * 31**rolling if i >= rolling else 0)
        heights.append((rolled * 0x9E3779B1 >> 15) % 2**32 if i >= rolling - 1 else -1)
    for i in range(1, len(lines) - 2):
        if heights[i - 1] < heights[i] >= heights[i + 1]:
            chunks.append((i + 1 - begin, "\n".join(lines[begin : i + 1])))
            begin = i + 1
    return [*chunks, (len(lines) - begin, "\n".join(lines[begin:]))]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [line_chunks(text.as_py()) for text in batch.column("text")]
        rows = pa.array([i for i, chunks in enumerate(cut) for _ in chunks], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                pa.array([k for chunks in cut for k in range(len(chunks))], pa.int32()),
                pa.array([n for chunks in cut for n, _ in chunks], pa.int32()),
                pa.array([chunk for chunks in cut for _, chunk in chunks], pa.string()),
            ],
            names=["doc_id", "text_key", "part", "lines", "chunk"],
        )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with repeated chunks of two lines or more taken out of text, and the columns n_lines and n_removed_lines.

    Of each such chunk, its first occurrence stays: that in the document of smallest
    doc_id, null last, and there the first. Chunks are equal only if all their bytes
    are: they are grouped by their text. Texts of a single line always stay. A document
    left without lines keeps its row with an empty text; null texts stay null.
    Rows that repeat both doc_id and text come out once.
    """
    keys = [F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key")]
    parts = docs.where("text is not null").select(*keys, F.col("text").cast("string").alias("text")).mapInArrow(_cut, "doc_id long, text_key long, part int, lines int, chunk string")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "part")
    once = parts.where("lines > 1").groupBy(F.xxhash64("chunk"), "chunk").agg(F.min(place).alias("place"), F.first("lines").alias("lines"))
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"], F.col("text").isNull().alias("_no_text"), (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("_lines"))
    none = F.lit(None)
    pieces = (
        parts.where("lines = 1").select("doc_id", "text_key", "part", "lines", "chunk", none.cast(docs.select(rest.alias("r")).schema["r"].dataType).alias("rest"))
        .union(once.select("place.doc_id", "place.text_key", "place.part", "lines", "chunk", none))
        .union(docs.select(*keys, none, F.lit(0), none, rest))
    )
    whole = pieces.groupBy("doc_id", "text_key").agg(
        F.first("rest", ignorenulls=True).alias("rest"),
        # A set: rows that repeat a text of one line bring its only chunk each.
        F.array_sort(F.collect_set(F.when(F.col("part").isNotNull(), F.struct("part", "chunk", "lines")))).alias("chunks"),
    )
    kept = F.aggregate("chunks", F.lit(0).cast("long"), lambda total, chunk: total + chunk["lines"])
    text = F.when(~F.col("rest._no_text"), F.concat_ws("\n", F.col("chunks.chunk")))
    lines = F.coalesce("rest._lines", F.lit(0))
    columns = [text.alias("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return whole.select(*columns, lines.cast("long").alias("n_lines"), (lines - kept).cast("long").alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without repeated chunks of lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without repeated chunks of lines, and without those that repeat others in whole; n_chars follows the new text."""
    left = without_repeated_lines(set_apart(docs, "doc_id", "text", "n_chars")).where("n_removed_lines = 0 or n_removed_lines < n_lines")
    return put_back(left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)
