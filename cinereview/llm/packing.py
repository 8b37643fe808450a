"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.llm.components import staged
from cinereview.llm.running import running_total
from cinereview.llm.words import runs

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Id put after each document.
END_ID = 1
#: A worker forgets its words once it knows this many: some 60 MB, which it holds between tasks.
KNOWN_WORDS = 400_000
#: Bytes of text tokenised at once.
RUN_BYTES = 1 << 20
#: Marks that often follow a word. The bar stays, as it is part of special tokens such as <|endoftext|>.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~"
#: Latin letters and digits; the capital I with a dot isn't one letter in lower case.
LATIN = "0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"


class WordTokenizer:
    """Ids of texts from the ids of their distinct words.

    Only for tokenizers whose tokens never span white space, which then also
    has no token of its own. Equal words are tokenised once, and so are words that
    differ in the marks after them if the tokenizer parts these anyway.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        parted = "".join(re.escape(mark) for mark in MARKS if self._parts(mark))
        self.marked = f"([{LATIN}])([{parted}])" if parted else None
        self._forget()

    def _parts(self, mark: str) -> bool:
        """Whether no token holds a letter or digit and this mark after it."""
        split = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str
        return bool(split) and all(split(f"{sign}{mark}{sign}")[0][1] == (0, 1) for sign in "aA\u00e91")

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes, self.flat = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32)])

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, each text closed by end_id, and their offsets."""
        texts = texts.fill_null("")
        if self.marked:
            texts = pc.replace_substring_regex(texts, self.marked, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        code = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        # The end id counts as one more known word, which follows each text's last.
        sizes, flat = np.append(self.sizes, 1), np.append(self.flat, np.uint32(end_id))
        per_text = np.diff(words.offsets.to_numpy())
        codes = np.insert(code[coded.indices.to_numpy()], np.cumsum(per_text), len(sizes) - 1)
        length = sizes[codes]
        ends = np.cumsum(length)
        take = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - length), length) + np.arange(length.sum())
        return flat[take], np.concatenate([[0], ends[np.cumsum(per_text + 1) - 1]]).astype(np.int64)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file, so that words are learnt once and not in every task."""
    return WordTokenizer(path)


def _pieces(path: str, sequence_tokens: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for i, j in runs(batch.column("text"), RUN_BYTES):
                ids, at = tokenizer.ids(batch.column("text").slice(i, j - i), end_id)
                count = -(-np.diff(at) // sequence_tokens)
                text = np.repeat(np.arange(j - i), count)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * sequence_tokens
                begin = at[:-1][text] + start
                stop = np.minimum(begin + sequence_tokens, at[1:][text])
                ids = ids.astype("<u4")
                columns = {
                    "doc_id": batch.column("doc_id").slice(i, j - i).take(pa.array(text)),
                    "start": start,
                    "length": stop - begin,
                    "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(begin, stop)], dtype=np.int64),
                    "doc_tokens": np.diff(at)[text],
                }
                if with_ids:
                    columns["ids"] = pa.array([ids[a:b].astype(np.int32) for a, b in zip(begin, stop)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def packing_patterns(histogram: dict[int, int], sequence_tokens: int) -> list[tuple[int, list[int]]]:
    """Patterns (count, lengths) that hold histogram[length] pieces of each length.

    Lengths are placed longest first, each into the packs with most room left.
    Packs of one content are one pattern with a count, so the work depends on
    the number of different lengths, not of pieces.
    """
    open_packs: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r in open_packs if open_packs[r]), default=0)
            if room < length:
                open_packs.setdefault(sequence_tokens - length, []).append((left, [length]))
                break
            count, lengths = open_packs[room].pop()
            used = min(left, count)
            if used < count:
                open_packs[room].append((count - used, lengths))
            open_packs.setdefault(room - length, []).append((used, [*lengths, length]))
            left -= used
    return [pattern for room in sorted(open_packs) for pattern in open_packs[room]]


def _places(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences, and where in them."""
    rows, ranks, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, rank + count, sequence - rank, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["_length", "_from", "_to", "_sequence", "offset"])


def packed(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset.

    docs needs doc_id and text. A document is its text's ids and end_id; null
    and empty texts are end_id alone. Documents longer than a sequence are cut
    at its length, and the last pieces are packed together. Columns: doc_id,
    start, length, ids_crc32, doc_tokens, ids (with_ids only), sequence_id and
    offset. Rows that repeat a doc_id are documents of their own. The driver
    holds one count per length, sequence_tokens at most; no documents give no rows.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = staged(texts.mapInArrow(_pieces(tokenizer_path, sequence_tokens, end_id, with_ids), schema))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        _places(packing_patterns(histogram, sequence_tokens)), "_length long, _from long, _to long, _sequence long, offset long"
    )
    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", "_one", ["doc_id", "start", "ids_crc32"])
    here = (F.col("length") == F.col("_length")) & (F.col("before") >= F.col("_from")) & (F.col("before") < F.col("_to"))
    ranked = ranked.join(F.broadcast(places), here).withColumn("sequence_id", F.col("_sequence") + F.col("before"))
    return ranked.select(*pieces.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the documents with its place in a training sequence; ids are given as their checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, with_ids=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their ids and places in training sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
