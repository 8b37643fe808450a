"""Report jobs write ordered text, refuse existing folders, and summarise what they wrote."""

import os
import tempfile

import pytest

from cinereview.plans.reports import REPORTS, Parsed, report_rows, run_reports, write_report
from cinereview.sources.tables import Tables
from tests.conftest import data_dir


def parsed(spark, base):
    t = Tables(spark, base)
    return t, Parsed.from_landing(t.rating_lines, t.movie_lines, t.user_lines, t.review_lines, t.stopwords)


def test_written_lines_follow_the_stated_order(spark):
    _, p = parsed(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="reports-")
    write_report(spark, "movie_rating_report", p, out)
    written = [r[0] for r in spark.read.text(os.path.join(out, "movie_rating_report")).collect()]
    want = [r["line"] for r in report_rows("movie_rating_report", p).orderBy("movie_id").collect()]
    assert written == want
    with pytest.raises(FileExistsError):
        write_report(spark, "movie_rating_report", p, out)


def test_multi_output_jobs_write_one_folder_per_output(spark):
    _, p = parsed(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="reports-")
    targets = write_report(spark, "review_word_label_report", p, out)
    assert sorted(targets) == ["aspect", "category", "words"]
    rows = report_rows("review_word_label_report", p)
    for output, path in targets.items():
        written = [r[0] for r in spark.read.text(path).collect()]
        part = rows.where(rows.output == output).collect()
        ordered = sorted(part, key=lambda r: (-r["n"], r["label"] is None, r["label"] or ""))
        assert written == [r["line"] for r in ordered]


def test_nightly_run_summarises_every_output_and_refuses_reuse(spark):
    base = data_dir("sf0.001")
    t, p = parsed(spark, base)
    out = tempfile.mkdtemp(prefix="nightly-")
    summary = run_reports(spark, t.rating_lines, t.movie_lines, t.user_lines, t.review_lines, t.stopwords, out)
    got = {(r["job"], r["output"]): r["rows"] for r in summary.collect()}
    assert set(got) == {(n, o) for n, spec in REPORTS.items() for o in spec.outputs}
    for (job, output), n in got.items():
        rows = report_rows(job, p)
        if output:
            rows = rows.where(rows.output == output)
        assert rows.count() == n
    with pytest.raises(FileExistsError):
        run_reports(spark, t.rating_lines, t.movie_lines, t.user_lines, t.review_lines, t.stopwords, out)
