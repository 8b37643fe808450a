"""Removing passages that documents repeat, word by word.

A word goes if a window of consecutive words around it starts earlier in the
corpus too. Every window is sure to hold the phrase of lowest hash within it,
so a window can only recur where such a phrase does. Phrases are counted over
all documents. Documents are dealt into blocks; each block compiles the phrases that
recur and occur in it into an Aho-Corasick automaton, and streams its
documents through it, which alone locates them. Only the windows around those places are
then traced to their earliest start.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.llm.words import runs, span_hashes, words_of

WINDOW_WORDS = 20
PHRASE_WORDS = 8
#: Text of one block, which a single task holds.
BLOCK_BYTES = 8 << 20


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words end to end, and the offsets of the texts."""
    parts = [words_of(texts.slice(i, j - i)) for i, j in runs(texts)]
    counts = np.concatenate([[0], *(np.diff(p.first) for p in parts)]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)]), np.cumsum(counts)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether a window of `size` words of one text starts there."""
    fits = np.zeros(first[-1] + 1, dtype=np.int64)
    long_enough = np.diff(first) >= size
    np.add.at(fits, first[:-1][long_enough], 1)
    np.add.at(fits, first[1:][long_enough] - size + 1, -1)
    return np.cumsum(fits)[:-1] > 0


def letters(words: np.ndarray) -> np.ndarray:
    """One ASCII character out of 64 for each word, so that a phrase is a short string and no automaton's node has many edges to try."""
    return (48 + (words & np.uint64(63))).astype(np.uint8)


def marker_phrases(words: np.ndarray, first: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the phrases that are the lowest of some window."""
    starts = np.flatnonzero(window_starts(first, window))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(len(words) - phrase + 1)
    hashes = span_hashes(words, at, at + phrase)
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, window - phrase + 1).argmin(axis=1)
    places = np.unique(starts + lowest[starts])
    return hashes[places], places


def _count_phrases(window: int, phrase: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            order = np.argsort(blocks, kind="stable")
            texts, blocks = batch.column("text").take(pa.array(order)), blocks[order]
            edges = np.concatenate([np.flatnonzero(np.diff(blocks, prepend=-1)), [len(blocks)]])
            for i, j in zip(edges[:-1], edges[1:]):
                words, first = word_hashes(texts.slice(i, j - i))
                hashes, places = marker_phrases(words, first, window, phrase)
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                spelled = letters(words)[places[at][:, None] + np.arange(phrase)]
                spelled = pa.Array.from_buffers(pa.string(), len(n), [None, pa.py_buffer(np.arange(len(n) + 1, dtype=np.int32) * phrase), pa.py_buffer(spelled)])
                yield pa.RecordBatch.from_pydict({"phrase": found.view(np.int64), "block": np.full(len(n), blocks[i]), "n": n.astype(np.int32), "letters": spelled})

    return count


def occurrences(words: np.ndarray, phrases: list[str], size: int) -> np.ndarray:
    """Where any of the phrases, given by the letters of their words, starts among the words.

    Other phrases of the same letters are found too; they are rare, and the caller looks at whole windows.
    """
    if not phrases:
        return np.zeros(0, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase)
    automaton.make_automaton()
    return np.fromiter((end for end, _ in automaton.iter(letters(words).tobytes().decode("ascii"))), np.int64) - size + 1


def _ordered(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _texts(docs: pa.Table) -> pa.Array:
    column = docs.column("text")
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())


def _locate(window: int, phrase: int):
    def locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        docs = _ordered(docs)
        words, first = word_hashes(_texts(docs))
        places = occurrences(words, phrases.column("letters").to_pylist(), phrase)
        # A window holds a phrase that starts up to window - phrase words after it.
        near = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(places - (window - phrase), 0), 1)
        np.add.at(near, places + 1, -1)
        starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & window_starts(first, window))
        hashes, earliest = np.unique(span_hashes(words, starts, starts + window), return_index=True)
        text = np.searchsorted(first, starts[earliest], side="right") - 1
        return pa.table({"window": hashes.view(np.int64), "doc_id": docs.column("doc_id").to_numpy()[text]})

    return locate


def _remove(window: int):
    def remove(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        docs = _ordered(docs)
        texts = _texts(docs)
        words, first = word_hashes(texts)
        starts = np.flatnonzero(window_starts(first, window))
        hashes = span_hashes(words, starts, starts + window)
        later = np.ones(len(starts), dtype=bool)
        later[np.unique(hashes, return_index=True)[1]] = False
        later |= np.isin(hashes, repeated.column("window").to_numpy().view(np.uint64))
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        cover[starts[later]] += 1
        np.add.at(cover, starts[later] + window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        kept = []
        for text, a, b, n in zip(texts, first[:-1], first[1:], removed):
            own = (text.as_py() or "").encode().split()
            kept.append(b" ".join(own if not n else [w for w, g in zip(own, gone[a:b].tolist()) if not g]).decode())
        return pa.table({"row_id": docs.column("row_id"), "n_words": np.diff(first), "n_removed": removed.astype(np.int64), "kept_text": pa.array(kept, pa.string())})

    return remove


def without_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the words left joined by single spaces.

    docs needs doc_id and text. A window is window_words consecutive words of
    one document; a word is removed if it lies in a window that also starts
    in a document of smaller doc_id, or earlier in its own. Windows are judged
    on the texts as given. Null texts have no words. Null ids come last, and rows
    that repeat an id follow one another by text, so a later one counts as later.
    Windows are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), F.col("doc_id").cast("long").alias("row_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // block_bytes + 1)).cast("int")
    blocks = texts.withColumn("block", block)

    phrases = blocks.select("block", "text").mapInArrow(_count_phrases(window_words, phrase_words), "phrase long, block int, n int, letters string")
    phrases = phrases.withColumn("n", F.sum("n").over(Window.partitionBy("phrase"))).where("n > 1").select("block", "letters")
    located = blocks.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(_locate(window_words, phrase_words), "window long, doc_id long")

    # A block removes its own later starts by itself; it has to be told of earlier ones elsewhere.
    repeated = located.withColumn("earliest", F.min("doc_id").over(Window.partitionBy("window"))).where("earliest < doc_id").select(block.alias("block"), "window")
    kept = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_remove(window_words), "row_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("row_id", "doc_id")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words in and removed from every document, with the digest of what is kept."""
    kept = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
