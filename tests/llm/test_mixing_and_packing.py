"""Mixing and packing against plain versions. All rows are made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinereview.llm import mixing, packing

SCHEMA = "doc_id long, text string, source string, size string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(1, None, None, "clash"), (2, "", "b", None), (None, "no id", "a", "x"), (3, "same", "a", "x"), (3, "same", "a", "x")]
    out += [(10 + i, " ".join(rng.choices(["Day's", "nïght", "über-all", "x y", "42"], k=rng.choice([1, 7, 300, 2500]))), rng.choice("aaaaaaaabcd"), "x") for i in range(80)]
    return out


def plain_targets(sizes, weights=(1, 2, 3)):
    """Targets by capping and resharing until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {}
    while True:
        free = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 3.0 * sizes[s] for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target | capped
        capped |= above


def test_mix_meets_every_target(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).drop("size")
    got = mixing.mixed(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r.size == len((r.text or "").split(" ")) - (not r.text) or " " in r.text
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    expected = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert abs(taken[r.source] - r.target) <= 1
    again = mixing.mixed(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mixed_corpus_keeps_columns_and_repeats_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(spark, docs, "")
    assert mix.columns == docs.columns
    assert max(r["count"] for r in mix.where("doc_id > 3").groupBy("doc_id").count().collect()) <= 3


def test_every_id_lies_in_one_place(spark, rows):
    tokenizer = Tokenizer.from_file(PATH)
    got = packing.packed(spark.createDataFrame(rows, SCHEMA), PATH, sequence_tokens=512).collect()
    expected = sorted(str(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for _, t, _, _ in rows)
    texts, sequences = {}, {}
    for r in sorted(got, key=lambda r: r.start):
        assert r.length == len(r.ids) <= 512 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (None, 3):
            texts.setdefault(r.doc_id, []).extend(r.ids)
            assert r.start + r.length <= r.doc_tokens
    assert all(str(ids) in expected for ids in texts.values()) and len(texts) == len(rows) - 3
    assert sum(r.length for r in got) == sum(x.count(",") + 1 for x in expected)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.packed(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_words_are_tokenised_apart_from_the_marks_after_them():
    tokenizer, words = packing.WordTokenizer(PATH), packing.WordTokenizer(PATH)
    signs = [chr(c) for c in range(0x30, 0x250) if chr(c).isalnum()]
    # Made-up text: each letter or digit before each mark, marks that join what follows, and special tokens.
    texts = [" ".join(f"x{sign}{mark}" for sign in signs) for mark in packing.MARKS + "|"]
    texts += ["it's x'll. 3.14,5 a=\u0338b a.\u0301 e\u0301! I\u0307. a<|endoftext|>.b <|startoftext|>!", "U.S.A. (a)... --", " , "]
    ids, at = tokenizer.ids(pa.array(texts), 1)
    for text, start, end in zip(texts, at, at[1:]):
        assert ids[start:end].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids + [1]
    words.ids(pa.array(["house, house. house! (house) house;house"]), 1)
    assert set(words.known) == {"house", ",", ".", "!", "(house", ")", ";house"}


def test_patterns_hold_every_piece_with_little_padding():
    rng = random.Random(5)
    histogram = {length: rng.randint(1, 500) for length in range(1, 2049, 3)}
    patterns = packing.packing_patterns(histogram, 2048)
    held = {}
    for count, lengths in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            held[length] = held.get(length, 0) + count
    assert held == histogram
    room = sum(count * 2048 for count, _ in patterns)
    assert 1 - sum(n * c for n, c in histogram.items()) / room < 0.05
    assert len(patterns) < 3 * len(histogram)
