"""Stages of the corpus pipeline keep every column, also with clashing names, and treat repeated rows alike. All rows are made up."""

import pytest

from cinereview.llm import mixing, near_duplicates, quality, repeated_lines

CLASHES = "source_size target before _source size taken n_lines n_removed_lines accepted quality_score toxicity_score _score root kept_id exact_key rows _row".split()
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, " + ", ".join(f"{name} string" for name in CLASHES)
STORY = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (5, "x y", "a"), (5, "x y", "a"), (None, None, None), (None, None, None), (None, "no id", None), (6, "", "b"),
        (7, STORY, "a"), (7, "other words under one id", "a"), (9, STORY + " end", "b"), (9, "not alike at all", "b"), (9, STORY.upper(), "b"),
    ]
    table = [(i, t, s, "en", len(t or ""), *[f"{name} of {i}" for name in CLASHES]) for i, t, s in rows]
    return spark.createDataFrame(table, SCHEMA)


def test_columns_keep_their_values(spark, docs, tmp_path):
    spark.createDataFrame([(7, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (quality.keep_accepted, repeated_lines.remove_repeated_lines, near_duplicates.keep_one_per_group, mixing.mix_sources):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in CLASHES)
        assert {(r.doc_id, r.text) for r in rows} <= {(r.doc_id, r.text) for r in docs.collect()}


def test_repeated_one_line_rows_keep_their_text(spark, docs):
    got = repeated_lines.without_repeated_lines(docs.select("doc_id", "text")).where("doc_id = 5").collect()
    assert [tuple(r) for r in got] == [(5, "x y", 1, 0)]


def test_one_text_of_each_group_stays_once(spark, docs):
    kept = sorted(f"{r.doc_id} {r.text}" for r in near_duplicates.keep_one_per_group(spark, docs, "").collect())
    assert kept == sorted(["5 x y", "None None", "None None", "None no id", "6 ", f"7 {STORY}", "7 other words under one id", "9 not alike at all"])
