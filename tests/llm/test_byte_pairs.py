"""Byte-level token ids against the tiktoken library. All texts are made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from cinereview.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def plain():
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=byte_pairs.coder(PATH).ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, plain):
    rng = random.Random(4)
    texts = [None, "", " ", "   x　 y", "x\n\n y \x1c z\x85 q", "it's 'll  don't", "a" * 30_000, " " * 5000 + "x", "".join(rng.choices("0123456789", k=30_000))]
    texts += ["".join(rng.choices("ab'st dreé   \n1٣汉字กข́😀\x1f\x85", k=rng.randint(1, 40))) for _ in range(500)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", None), (1, "again", "x"), (1, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_pairs.decoded(byte_pairs.encoded(docs, PATH), PATH).collect()
    expected = [(i, (t or "").encode(), plain.encode_ordinary(t or "")) for i, t, _ in rows]
    assert sorted((str(r.doc_id), bytes(r.bytes), r.ids) for r in got) == sorted((str(i), b, ids) for i, b, ids in expected)
    assert all(r.n_tokens == len(r.ids) and r.ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest() for r in got)
    at_once = byte_pairs.encoded(docs, PATH, with_bytes=True).collect()
    assert sorted(map(str, at_once)) == sorted(map(str, got))
    assert byte_pairs.encoded(docs.limit(0), PATH).count() == 0


def test_query_and_heap_contract_alike(plain, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choices("etaoinshré", k=rng.randint(1, 50))).encode() for _ in range(2000)]
    sizes, ids = byte_pairs.BytePairs(PATH).contracted(words)
    monkeypatch.setattr(byte_pairs, "LONG_WORD", 0)
    assert all((a == b).all() for a, b in zip((sizes, ids), byte_pairs.BytePairs(PATH).contracted(words)))


def test_forgetting_words_changes_nothing(plain, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 2)
    coder = byte_pairs.BytePairs(PATH)
    for text in ("one two three", "three four", "two one", "one two three"):
        assert coder.encode(pa.array([text]))[0].tolist() == plain.encode_ordinary(text)
