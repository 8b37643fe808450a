"""Manifests against a plain hash tree. All rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cinereview.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """Root of a list of digests, and each one's proof as (place, others) per level."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for proof, i in zip(proofs, at):
            run = digests[i // 16 * 16 : i // 16 * 16 + 16]
            proof.append((i % 16, run[: i % 16] + run[i % 16 + 1 :]))
        digests = [digest(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
        at = [i // 16 for i in at]
    return digests[0], proofs


def plain_manifest(rows):
    sources = {}
    for row in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(sources[name])]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    for name, (subroot, proofs), top in zip(names, trees, tops):
        for (known, doc_id, leaf), proof in zip(sorted(sources[name]), proofs):
            yield doc_id if known else None, leaf, subroot, root, proof + top


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 16}, {"a": 17, "b": 1}, {None: 3, "": 4097, "é": 256, "Z": 300}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 5000, source, None if i % 3 else "en", i, f"Text {i}" if i % 5 else None, "clash", 0) for source, n in sizes.items() for i in range(n)]
    if None in sizes:
        rows += [(None, None, None, None, None, "x", 1), (None, None, None, None, "", "x", 1), rows[0], rows[0]]
    got = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.length("text"))
    got = got.withColumn("folded", manifest.folded_root("leaf", F.col("proof"))).collect() if rows else got.collect()
    expected = list(plain_manifest(rows)) if rows else []
    assert all(r.folded == r.root for r in got)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [(s.place, s.others) for s in r.proof]) for r in got]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_altered_document_fails(spark):
    rows = [(i, "a", "en", 1, f"Text {i}", "", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = manifest.manifest(docs, manifest.leaf_digest(text=F.when(F.col("doc_id") == 7, "Text 8").otherwise(F.col("text"))))
    intact = changed.select("doc_id", (manifest.folded_root("carried", F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert [r.doc_id for r in intact if not r.ok] == [7]
