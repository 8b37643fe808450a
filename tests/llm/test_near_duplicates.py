"""Near-duplicate groups against a plain all-pairs comparison. All texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cinereview.llm import near_duplicates as nd
from cinereview.llm.components import connected_components

SCHEMA = "doc_id long, text string, root string"


def plain_groups(rows, size=5, least=85):
    """component_id of each doc_id by comparing all pairs of shingle sets."""
    sets = {}
    for i, text, *_ in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "long " * 3000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 300))
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile", [nd.TILE_SHINGLES, 700])
def test_groups_equal_all_pairs_comparison(spark, rows, tile):
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), tile_shingles=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f", "x"), (3, "a b c d e f", "x"), (3, "a b c d e f", "x"), (3, "other words", "x"), (4, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs).collect())
    assert got == [(0, 2, 3), (3, 1, 3), (3, 2, 3), (3, 2, 3), (4, 0, 4)]
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = nd.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in plain_groups(rows, least=80).items() if i == group}


def test_copies_of_80_to_85_percent_go(spark):
    pairs = []
    for k in range(60):
        # Of 104 words, 100 shingles are the first text's; a changed end of 10 or 11 words leaves 90 or 89 of them.
        words, changed = [f"t{k}w{i}" for i in range(104)], 10 + k % 2
        pairs += [(2 * k, " ".join(words), ""), (2 * k + 1, " ".join(words[:-changed] + [f"t{k}x{i}" for i in range(changed)]), "")]
    assert all(a == b for a, (_, b) in plain_groups(pairs).items())
    kept = nd.keep_one_per_group(spark, spark.createDataFrame(pairs, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {2 * k for k in range(60)}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (600, 200, 200))
    sets = np.concatenate([shared, a, shared, b])
    signature = nd.super_minhash(sets, np.array([0, 800, 1600, 1600]), 512)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.08
    assert len(np.unique(nd.super_minhash(shared[:3], np.array([0, 3]), 64))) == 64
    assert (signature[2] == np.iinfo(np.uint64).max).all()


def test_words_end_at_texts_and_white_space():
    sets, first, _ = nd.shingle_sets(pa.array(["ab cd", "ab", None, "cd\tAB", "cd ab"]), 1)
    assert np.diff(first).tolist() == [2, 1, 0, 2, 2]
    assert set(sets[first[0] : first[1]]) == set(sets[first[3] : first[4]])


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    roots = {r.id: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in (100, 101, 102)}) == 1
    assert roots[0] != roots[100] and 200 not in roots
