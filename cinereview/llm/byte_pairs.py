"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

Each worker keeps a small DuckDB database with one row per pair of tokens that make
up another. A recursive query takes rows (word, position, token), joins neighbours
to that table, contracts each word's leftmost pair of lowest rank and repeats until
no pair is left. Words are encoded once per worker process.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cinereview.llm.known_ids import KnownIds
from cinereview.llm.words import buffers, runs

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: White space beyond ASCII, as the split pattern means it.
WIDE_SPACE = "\x85\xa0                　"
WHITE = r"\t-\r " + WIDE_SPACE
#: Contractions, letters, digits and other signs, the last three with a space before; then white space without the one before a word.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
#: A worker forgets its words, or its chunks of text, once it knows this many.
KNOWN_WORDS = 1_000_000
#: Bytes of text encoded at once, and of words in one query.
RUN_BYTES = 4 << 20
QUERY_BYTES = 1 << 19
#: Longer words are contracted outside the database: its query takes a step per contraction.
LONG_WORD = 64
#: Tokens decoded at once.
DECODED_TOKENS = 1 << 20

ENCODED = "doc_id long, n_tokens long, ids array<int>, ids_sha256 string"

# A pair's order is its rank, then its position. Words stay in the working table while they have a pair to contract.
CONTRACT_SQL = """
WITH RECURSIVE steps AS (
    SELECT 0 AS step, word, pos, id FROM start
    UNION ALL
    (WITH neighbours AS (
        SELECT word, pos, id, lead(word) OVER in_order AS next_word, lead(pos) OVER in_order AS next_pos, lead(id) OVER in_order AS next_id
        FROM steps WINDOW in_order AS (ORDER BY word, pos)
    ), best AS (
        SELECT word, min((joined::BIGINT << 32) | pos) AS pair, arg_min(next_pos, (joined::BIGINT << 32) | pos) AS gone
        FROM neighbours JOIN merges ON id = first AND next_id = second
        WHERE word = next_word GROUP BY word
    )
    SELECT step + 1, steps.word, pos, CASE WHEN pos = (pair & 4294967295) THEN pair >> 32 ELSE id END::INTEGER
    FROM steps JOIN best ON steps.word = best.word WHERE pos <> gone)
)
SELECT word, id FROM steps WHERE (word, step) IN (SELECT word, max(step) FROM steps GROUP BY word) ORDER BY word, pos
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex_bytes, '' ORDER BY pos)) AS bytes FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class BytePairs:
    """Encoder and decoder of one vocabulary, a file with each token's bytes in base 64 and its rank, which is its id."""

    def __init__(self, path: str):
        import duckdb
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = regex.compile(SPLIT).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        # Bytes that stand side by side in no token are never joined: words can be cut there.
        self.side_by_side = np.zeros((256, 256), dtype=bool)
        merges = []
        for token, rank in self.ranks.items():
            self.side_by_side[list(token[:-1]), list(token[1:])] = True
            cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
            merges += [(self.ranks[a], self.ranks[b], rank) for a, b in cuts if a in self.ranks and b in self.ranks]
        first, second, joined = np.array(merges, dtype=np.int32).T
        self.joined = {(a, b): rank for a, b, rank in merges}
        self.db = duckdb.connect(config={"threads": 1})
        self._table("merges", first=first, second=second, joined=joined)
        self._table("vocabulary", id=np.array(list(self.ranks.values()), np.int32), hex_bytes=[t.hex() for t in self.ranks])
        self.pieces, self.chunks = KnownIds(), KnownIds()

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def contracted(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and all their ids end to end. No word may be empty."""
        data = np.frombuffer(b"".join(words), np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.append(True, ~self.side_by_side[data[:-1], data[1:]])
        begins[np.cumsum(size)[:-1]] = True
        part = (np.cumsum(begins) - 1).astype(np.int32)
        of_part = np.repeat(np.arange(len(words)), size)[begins]
        long = (np.bincount(part) > LONG_WORD)[part]
        ids = self.byte_ids[data]
        self._table("start", word=part[~long], pos=np.arange(len(part), dtype=np.int32)[~long], id=ids[~long])
        done = [tuple(self.db.execute(CONTRACT_SQL).fetchnumpy().values())]
        for word in np.unique(part[long]).tolist():
            found = self._contracted_long(ids[np.searchsorted(part, word) : np.searchsorted(part, word, "right")].tolist())
            done.append((np.full(len(found), word), np.array(found, np.int32)))
        part, ids = (np.concatenate(column) for column in zip(*done))
        return np.bincount(of_part[part], minlength=len(words)), ids[np.argsort(part, kind="stable")]

    def _contracted_long(self, ids: list[int | None]) -> list[int]:
        """The same contractions for one long word, with a heap of its pairs."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs = [(self.joined[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.joined]
        heapify(pairs)
        while pairs:
            rank, i = heappop(pairs)
            gone = after[i]
            if gone == len(ids) or self.joined.get((ids[i], ids[gone])) != rank:
                continue
            ids[i], ids[gone], after[i] = rank, None, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids) and (pair := (ids[left], ids[after[left]])) in self.joined:
                    heappush(pairs, (self.joined[pair], left))
        return [i for i in ids if i is not None]

    def _learn(self, chunks: list[bytes]) -> None:
        """Remember the ids of chunks of text, put together from those of their words."""
        split = [self.split(chunk.decode()) for chunk in chunks]
        words = [word for pieces in split for word in pieces]
        fresh = [word.encode() for word in dict.fromkeys(words) if word not in self.pieces.number]
        whole = [word for word in fresh if word in self.ranks]
        self.pieces.add([w.decode() for w in whole], np.ones(len(whole), np.int64), np.array([self.ranks[w] for w in whole], np.int32))
        rest = [word for word in fresh if word not in self.ranks]
        for i, j in runs(pa.array(rest, pa.binary()).cast(pa.string()), QUERY_BYTES):
            self.pieces.add([w.decode() for w in rest[i:j]], *self.contracted(rest[i:j]))
        sizes, flat = self.pieces.take(np.fromiter(map(self.pieces.number.__getitem__, words), np.int64, len(words)))
        of_chunk = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, split), np.int64, len(split)))
        self.chunks.add(chunks, np.bincount(of_chunk, sizes, len(chunks)).astype(np.int64), flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text's begin and end. Null counts as empty."""
        data, at = buffers(texts)
        starts = chunk_starts(data, at)
        ends = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.chunks.number) > KNOWN_WORDS:
            self.chunks = KnownIds()
        if len(self.pieces.number) > KNOWN_WORDS:
            self.pieces = KnownIds()
        self._learn([chunk for chunk in distinct if chunk not in self.chunks.number])
        number = np.fromiter(map(self.chunks.number.__getitem__, distinct), np.int64, len(distinct))
        sizes, flat = self.chunks.take(number[coded.indices.to_numpy()])
        return flat, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The bytes of each text, given all ids end to end. Null and unknown ids give nothing."""
        texts = [bytearray() for _ in at[1:]]
        text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(at))
        for i in range(0, len(ids), DECODED_TOKENS):
            part = slice(i, i + DECODED_TOKENS)
            self._table("tokens", text=text[part], pos=np.arange(len(text[part]), dtype=np.int32), id=ids[part])
            for number, found in self.db.execute(DECODE_SQL).fetchall():
                texts[number] += found
        return [bytes(t) for t in texts]


def chunk_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where texts, given by their bytes and offsets, can be cut without changing their words: before white space that follows other signs."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    before = np.zeros(len(cuts), dtype=np.int64)
    wide = np.zeros(len(cuts), dtype=bool)
    for back in (1, 2, 3):
        before |= data[np.maximum(cuts - back, 0)].astype(np.int64) << 8 * (back - 1)
        coded = [int.from_bytes(c.encode(), "big") for c in WIDE_SPACE if len(c.encode()) == back]
        wide |= np.isin(before, coded)
    starts = np.zeros(len(data), dtype=bool)
    starts[at[:-1][at[:-1] < len(data)]] = True
    starts[cuts[~wide]] = True
    return np.flatnonzero(starts)


@cache
def coder(path: str) -> BytePairs:
    """One coder per worker process and file, so that words are learnt once and not in every task."""
    return BytePairs(path)


def _encode(path: str, with_bytes: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in runs(batch.column("text"), RUN_BYTES):
                ids, at = coder(path).encode(batch.column("text").slice(i, j - i))
                columns = {
                    "doc_id": batch.column("doc_id").slice(i, j - i),
                    "n_tokens": np.diff(at),
                    "ids": pa.ListArray.from_arrays(at.astype(np.int32), ids),
                    "ids_sha256": [hashlib.sha256(ids[a:b].astype("<u4")).hexdigest() for a, b in zip(at[:-1], at[1:])],
                }
                if with_bytes:
                    columns["bytes"] = pa.array(coder(path).decode(ids, at), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return encode


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            size = ids.value_lengths().fill_null(0).to_numpy()
            texts = coder(path).decode(ids.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(size)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "bytes"])

    return decode


def encoded(docs: DataFrame, ranks_path: str, with_bytes: bool = False) -> DataFrame:
    """Token ids of every document's whole text: doc_id, n_tokens, ids and ids_sha256, the hash of the ids as 32-bit integers.

    docs needs doc_id and text, other columns are ignored. Null and empty texts
    have no ids. Rows that repeat a doc_id are encoded one by one. With
    with_bytes the ids are decoded in the same pass, as in decoded.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_encode(ranks_path, with_bytes), ENCODED + ", bytes binary" * with_bytes)


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """tokens with the column bytes: the text that their ids stand for, which is UTF-8 if they are a whole text's."""
    return tokens.mapInArrow(_decode(ranks_path), StructType([*tokens.schema, StructField("bytes", BinaryType())]))


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and hash of each document's token ids, and the hash of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, with_bytes=True)
    return tokens.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
