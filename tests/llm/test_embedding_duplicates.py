"""Near-duplicate vectors against a plain all-pairs comparison. All vectors are made up for the test."""

import numpy as np
import pytest

from cinereview.llm import embedding_duplicates as ed

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    rows = []
    for label in (0, 1, None):
        for _ in range(12):
            base = rng.normal(size=16)
            near = [base + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.3, 0.4]) for _ in range(8)]
            rows += [([float(np.float32(x)) for x in v * rng.choice([1, 2])], label) for v in near]
    nan, inf = float("nan"), float("inf")
    rows += [(None, 0), ([], 0), ([0.0] * 16, 0), ([nan] * 16, 1), ([inf] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1), ([1.0, 2.0], 0), ([2.0, 4.0], 0)]
    return [(i, v, label, "clash") for i, (v, label) in enumerate(rows)]


def plain(rows, least=0.93):
    ok = {i: np.array(v, float) for i, v, label, _ in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x, _ in rows}
    links = {i: [j for j in ok if j != i and i in ok and label[i] == label[j] and len(ok[i]) == len(ok[j]) and ok[i] @ ok[j] / np.linalg.norm(ok[i]) / np.linalg.norm(ok[j]) >= least] for i in label}
    part = {i: i for i in label}
    for _ in rows:
        part = {i: min([part[i], *(part[j] for j in links[i])]) for i in part}
    return {i: (len(links[i]), part[i]) for i in label}


@pytest.mark.parametrize("tile", [ed.TILE_VECTORS, 20])
def test_links_equal_all_pairs_comparison(spark, rows, tile):
    got = ed.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), tile_vectors=tile).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain(rows)
    assert any(r.n_links for r in got)


def test_empty_table(spark):
    assert ed.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
