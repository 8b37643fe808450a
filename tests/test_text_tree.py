"""Trees of text files with any line ends, read back line by line. All texts are made up for the test."""

import random
import re
import tempfile

import pytest

from cinereview.plans import text_jobs
from cinereview.sources.readers import read_movies
from cinereview.sources.text_files import read_text_tree, write_text_files


@pytest.fixture(scope="module")
def files():
    rng = random.Random(3)
    ends = ["\n", "\r", "\r\n", "\n\r", "\r\r\n"]
    texts = {f"ratings/day {i}/naïve+file%20 {i}.txt": "".join(rng.choices(["1, 2, 3, 4", "x\x85y", "a b", "", " "], k=1)[0] + rng.choice(ends) for _ in range(400)) for i in range(4)}
    return texts | {"movies/a/empty.txt": "", "movies/b/one.txt": "1, Fog, Drama", "other/x.txt": "left out\n", "reviews/r.txt": "\r\n1;ok;;;\r\n"}


def lines_of(text):
    parts = re.split("\r\n|\r|\n", text)
    return parts if parts[-1] else parts[:-1]


def test_every_line_keeps_its_text_and_number(spark, files):
    root = tempfile.mkdtemp(prefix="text-tree-") + "/in"
    write_text_files(spark.createDataFrame(list(files.items()), "path string, content string"), root)
    expected = {(path, i + 1, line) for path, text in files.items() for i, line in enumerate(lines_of(text))}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in ("100", "101", old):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = [(r.file.split(root + "/")[1], r.line_no, r.line) for r in read_text_tree(spark, root).collect()]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert len(got) == len(expected) and set(got) == expected
    tables = tempfile.mkdtemp(prefix="text-tree-") + "/tables"
    accounted = text_jobs.ingest_text_tree(spark, root, tables)
    assert {(r.path, r.line_no, r.line) for r in accounted.collect()} == {e for e in expected if not e[0].startswith("other/")}
    good = accounted.where("reason is null").groupBy("path").count().collect()
    ratings = spark.read.parquet(f"{tables}/ratings").groupBy("path").count().collect()
    assert sorted(r for r in good if r.path.startswith("ratings")) == sorted(ratings)
    assert spark.read.parquet(f"{tables}/quarantine").count() == accounted.where("reason is not null").count()


def test_no_file_leaves_the_folder(spark):
    root = tempfile.mkdtemp(prefix="text-tree-")
    for path in ("../x.txt", "/x.txt", "a/", "a//b"):
        with pytest.raises(Exception, match="not a path below the folder"):
            write_text_files(spark.createDataFrame([(path, "x")], "path string, content string"), f"{root}/in")
    assert text_jobs.read_landing_tree(spark, root).count() == 0


def test_report_asks_for_its_inputs_and_keeps_existing_output(spark):
    root = tempfile.mkdtemp(prefix="text-report-")
    days = [("1/movies.txt", "1, Old, Drama"), ("2/movies.txt", "1, New, Drama"), ("1/r.txt", "5, 1, 4, 0\r5, 1, 3, 0\r\nbad"), ("1/n.txt", "1;good good;GENERAL;HOTEL;positive")]
    write_text_files(spark.createDataFrame(days, "path string, content string"), f"{root}/in")
    movies = [f"{root}/in/2/movies.txt", f"{root}/in/1/movies.txt"]
    inputs = {"rating_lines": [f"{root}/in/1/r.txt"], "movie_lines": movies}
    assert [r.title for r in read_movies(spark, *movies).collect()] == ["New"]
    with pytest.raises(ValueError):
        text_jobs.text_file_report(spark, "movie_rating_report", {**inputs, "user_lines": movies}, f"{root}/out")
    report = [(1, "New\tAverageRating: 3.50 (TotalRatings: 2)")]
    assert [tuple(r) for r in text_jobs.text_file_report(spark, "movie_rating_report", inputs, f"{root}/out").collect()] == report
    with pytest.raises(FileExistsError):
        text_jobs.text_file_report(spark, "movie_rating_report", inputs, f"{root}/out")
    assert spark.read.text(f"{root}/out/movie_rating_report").count() == 1
    several = text_jobs.text_file_report(spark, "aspect_extremes_report", {"review_lines": [f"{root}/in/1/n.txt"]}, f"{root}/out")
    assert [tuple(r) for r in several.collect()] == [(1, "HOTEL;1")]
