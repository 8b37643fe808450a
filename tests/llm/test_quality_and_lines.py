"""Quality scores and repeated lines on small made-up documents; insults are there to be recognised."""

import random

import numpy as np
import pytest

from cinereview.llm import quality
from cinereview.llm import repeated_lines as rl
import corpus_pipeline


def made_up(n, seed):
    """(doc_id, text, source, good, toxic): plain prose, text full of signs or capitals, and insults."""
    rng = random.Random(seed)
    words = ["ship", "harbour", "old", "wind", "rope", "sailed", "morning", "captain", "north", "water"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(["the", "of", "and", "to", "in", *words, *words]) + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(60, 200)))
        kind = rng.choice(["plain"] * 6 + ["signs", "capitals", "toxic"])
        if kind == "signs":
            text = text.replace(" ", "%%% ")
        elif kind == "capitals":
            text = text.upper()
        elif kind == "toxic":
            text = text.replace(" old", " you stupid idiot", 3).replace("rope", "pathetic", 1)
        rows.append((i, text, "abc"[i % 3], int(kind not in ("signs", "capitals")), int(kind == "toxic" and "idiot" in text)))
    return rows


@pytest.mark.parametrize("given", [True, False])
def test_scorers_agree_with_held_out_labels(spark, given):
    rows = made_up(900, 1)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, *_ in rows], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, g, x) for i, _, _, g, x in rows if i % 3 == 0], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.scored(docs, labels if given else None).collect()}
    held_out = [(got[i], bool(g and not x)) for i, _, _, g, x in rows if i % 3]
    assert np.mean([a == b for a, b in held_out]) > 0.95


def test_estimated_labels_count_beside_many_given_ones(spark):
    # No given label says toxic, so only estimated ones can teach what an insult is.
    rows = made_up(900, 4)
    harmless = [i for i, *_, toxic in rows if not toxic][:500]
    docs = spark.createDataFrame([(i, t) for i, t, *_ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, rows[i][3], 0) for i in harmless], "doc_id long, quality int, toxic int")
    toxicity = quality.scorers(docs, labels, training_documents=400)[1]
    assert toxicity[quality._hashes(["idiot"]) & np.uint64((1 << quality.FEATURE_BITS) - 1)][0] > 0


def test_reliable_labellers_outweigh_guesses():
    rng = np.random.default_rng(3)
    truth = rng.random(20000) < 0.4
    right = np.column_stack([rng.random(20000) < p for p in (0.95, 0.9, 0.6, 0.55)])
    votes = np.where(right == truth[:, None], quality.YES, quality.NO)
    patterns, which, counts = np.unique(np.column_stack([votes, np.zeros(20000, int)]), axis=0, return_inverse=True, return_counts=True)
    found = quality.posteriors(patterns, counts)[which.ravel()] > 0.5
    assert (found == truth).mean() > (np.mean(votes == quality.YES, axis=1) > 0.5).__eq__(truth).mean() + 0.03


def test_odd_documents_are_not_accepted(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "a " * 50000)], "doc_id long, text string")
    assert [r.accepted for r in quality.scored(docs).where("text is null or text = ''").collect()] == [False] * 3
    assert quality.scored(docs.limit(0)).count() == 0


def test_chunks_are_the_text_and_survive_shifts():
    rng = random.Random(8)
    passage = [f"line {i}" for i in range(30)]
    chunks = [set(rl.line_chunks("\n".join([*(str(rng.random()) for _ in range(n)), *passage]))) for n in (0, 1, 7)]
    assert "\n".join(c for _, c in rl.line_chunks("a\n\nb\n")) == "a\n\nb\n"
    assert len(chunks[0] & chunks[1] & chunks[2]) >= len(chunks[0]) - 2


def plain_lines(rows):
    """Texts left when every chunk of several lines stays only where it comes first."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for n, chunk in rl.line_chunks(text or ""):
            if n == 1 or chunk not in seen:
                kept.append(chunk)
            if n > 1:
                seen.add(chunk)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_repeated_lines_go(spark):
    rng = random.Random(5)
    passages = [[f"passage {p} line {i}" for i in range(8)] for p in range(5)]
    rows = [(0, None), (1, ""), (2, "\n\n\n"), (3, "\n\n\n")]
    rows += [(i, "\n".join([*(f"own {rng.random()}" for _ in range(rng.randint(0, 3))), *rng.choice(passages), "end"])) for i in range(4, 60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, part long")
    got = rl.without_repeated_lines(docs.repartition(3)).collect()
    assert {r.doc_id: r.text for r in got} == plain_lines(rows)
    assert all(r.part == r.doc_id and r.n_removed_lines <= r.n_lines for r in got)
    assert sum(r.n_removed_lines for r in got) > 200
    assert rl.without_repeated_lines(docs.limit(0)).count() == 0


def test_copied_texts_go_as_a_whole(spark):
    texts = ["\n".join(f"text {k} line {i}" for i in range(2 + k % 9)) for k in range(90)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in rl.without_repeated_lines(docs.repartition(3)).collect()}
    assert got == {i: (t, 0) for i, t in enumerate(texts)} | {90 + i: ("", 2 + i % 9) for i in range(90)}
    rows = docs.selectExpr("doc_id", "text", "0L n_chars").union(spark.createDataFrame([(500, None, None), (501, "", 0)], "doc_id long, text string, n_chars long"))
    assert {r.doc_id for r in rl.remove_repeated_lines(spark, rows, "").collect()} == {*range(90), 500, 501}


def test_pipeline_stages_hand_on_documents(spark, tmp_path):
    rows = made_up(200, 2)
    docs = [(i, t, "en", s, len(t)) for i, t, s, *_ in rows] + [(None, None, None, None, None), (5, rows[5][1], "en", "a", 1), (300, "x", None, None, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([r[0::3] + r[4:] for r in rows[:90]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    good = {i for i, _, _, g, x in rows if g and not x}
    assert packed and len({r.doc_id for r in packed} - good) <= 5
    assert all(len(r.ids) == r.length for r in packed)
