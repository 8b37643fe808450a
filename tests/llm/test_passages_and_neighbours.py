"""Repeated passages and nearest neighbours against plain versions. All rows are made up for the test."""

import random

import numpy as np
import pytest

from cinereview.llm import nearest_neighbours as nn
from cinereview.llm import repeated_passages as rp


def plain_removal(rows, size=20):
    """Kept words of each document by looking up every window's earliest start."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{i}é" for i in range(300)]
    passages = [rng.choices(words, k=n) for n in (19, 20, 21, 60, 200)]
    rows = [(0, None), (1, " \n"), (2, "la " * 70), (3, " ".join(words[:20])), (4, " ".join(words[:20]))]
    for i in range(5, 90):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += rng.choice(passages)[rng.randint(0, 5) :] + rng.choices(words, k=rng.randint(0, 40))
        rows.append((i, "\n".join(parts)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [rp.BLOCK_BYTES, 5000])
def test_removal_equals_plain_lookup(spark, texts, block):
    docs = spark.createDataFrame([(*r, "clash") for r in texts], "doc_id long, text string, block string").repartition(4)
    got = rp.without_repeated_passages(docs, block_bytes=block).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == plain_removal(texts)


def test_odd_ids_and_empty_table(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in rp.without_repeated_passages(docs).collect())
    assert got == [(0, 25), (7, 0), (7, 0), (7, 25)]
    assert rp.without_repeated_passages(docs.limit(0)).count() == 0


SCHEMA = "vec_id long, embedding array<float>, size string"


def plain_nearest(vectors, ids, query, own, k=5):
    scores = vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)
    return [int(i) for _, i in sorted((-round(s, 12), i) for s, i in zip(scores, ids) if i != own)[:k]]


def test_recall_over_shards_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24)) * 0.6).astype(np.float32)
    vectors[100:130] = vectors[50]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nn.nearest_neighbours(table.where("vec_id % 50 = 0"), table, shard_vectors=1200).collect()
    found = {}
    for r in sorted(got, key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append(r.vec_id)
        a, b = vectors[r.query_id].astype(float), vectors[r.vec_id].astype(float)
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    best = {q: plain_nearest(vectors.astype(float), range(3000), vectors[q].astype(float), q) for q in range(0, 3000, 50)}
    assert found[50] == best[50] == [100, 101, 102, 103, 104]
    assert sum(len(set(found[q]) & set(best[q])) for q in best) / (5 * len(best)) >= 0.95


def test_few_and_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [2.0, 2.0], ""), (3, None, ""), (4, [0.0, 0.0], ""), (5, [nan, 1.0], ""), (6, [None, 1.0], ""), (None, [1.0, 0.0], ""), (7, [1.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r.query_id, r.rank): r.vec_id for r in nn.nearest_neighbours(table, table).collect()}
    assert got == {(0, 1): 1, (0, 2): 2, (1, 1): 2, (1, 2): 0, (2, 1): 1, (2, 2): 0}
    assert nn.nearest_neighbours(table.limit(0), table).count() == 0
    assert nn.nearest_neighbours(table, table.limit(0)).count() == 0


def test_ties_go_to_the_smallest_ids_and_ids_appear_once(spark):
    rng = np.random.default_rng(5)
    others = [(1000 + i, v.tolist(), "") for i, v in enumerate(rng.normal(size=(300, 4)))]
    copies = [(i, [float(2**(i % 7)), 2.0 * 2**(i % 7), 0.0, 0.0], "") for i in range(400)]
    table = spark.createDataFrame(others + copies + copies[3:4] * 20 + [(2, [0.0, 0.0, 1.0, 0.5], "")], SCHEMA)
    got = nn.nearest_neighbours(spark.createDataFrame(copies[:1] * 2, SCHEMA), table).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]
