"""Registered jobs leave their outputs, and go on where their last run stopped."""

import glob
import os

import pytest

from cinereview import cli, jobs
from cinereview.plans import ingest
from cinereview.plans.reports import Parsed, run_report

from tests.conftest import data_dir


def _lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [line for part in parts for line in open(part, encoding="utf-8").read().splitlines()]


@pytest.fixture
def state(spark, tmp_path):
    spark.conf.set("spark.cinereview.state.dir", str(tmp_path / "state"))
    yield str(tmp_path / "state")
    spark.conf.unset("spark.cinereview.state.dir")


def test_report_is_written_in_order_and_never_over_another(spark, tmp_path):
    lines = lambda *texts: spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file string, line_no long, line string")
    parsed = Parsed.from_landing(
        rating_lines=lines("1, 10, 4.0, 5", "2, 9, 3.0, 5", "2, 10, 5.0, 5", "bad"), movie_lines=lines("9, Nine, Drama", "10, Ten, Drama")
    )
    rows = run_report(spark, "movie_rating_report", parsed, str(tmp_path)).collect()
    assert [r["movie_id"] for r in rows] == [9, 10]
    expected = ["Nine\tAverageRating: 3.00 (TotalRatings: 1)", "Ten\tAverageRating: 4.50 (TotalRatings: 2)"]
    assert [r["line"] for r in rows] == expected == _lines(tmp_path / "movie_rating_report")
    with pytest.raises(FileExistsError):
        run_report(spark, "movie_rating_report", parsed, str(tmp_path))


def test_outputs_follow_one_another(spark):
    rows = jobs.sentiment_top_words_report(spark, data_dir("sf0.001")).collect()
    outputs = [r["output"] for r in rows]
    assert outputs == sorted(outputs, reverse=True)  # positive, then negative
    for output in set(outputs):
        categories = [r["category"] for r in rows if r["output"] == output and r["category"] is not None]
        assert categories == sorted(categories)


def test_rerun_of_ingest_adds_nothing_and_keeps_line_counts(spark, state):
    base = data_dir("sf0.001")
    first = jobs.ingest_rating_files(spark, base).count()
    assert jobs.ingest_rating_files(spark, base).count() == first
    ledger = ingest.ingest_rating_files(spark, f"{state}/ratings", spark.read.parquet(f"{base}/rating_lines.parquet"))
    assert ledger.groupBy().sum("lines").first()[0] == spark.read.parquet(f"{base}/rating_lines.parquet").count()


def test_rerun_of_stream_and_sums_gives_the_same_rows(spark, state):
    base = data_dir("sf0.001")
    for job in (jobs.streaming_rating_dedup, jobs.streaming_movie_rating_stats, jobs.incremental_movie_rating_stats):
        first = sorted(map(str, job(spark, base).collect()))
        assert first and sorted(map(str, job(spark, base).collect())) == first


def test_one_report_from_its_own_files(spark, tmp_path):
    reviews = tmp_path / "reviews.txt"
    reviews.write_text("1;made up for the test;ROOM;CLEAN;negative\n2;also made up;ROOM;CLEAN;positive\n")
    assert cli.main(["report", "aspect_extremes_report", "--review-files", str(reviews), "--out", str(tmp_path / "out")]) == 0
    assert _lines(tmp_path / "out" / "aspect_extremes_report" / "negative") == ["CLEAN;1"]
    assert cli.main(["report", "movie_rating_report", "--review-files", str(reviews), "--out", str(tmp_path / "out")]) == 2
