"""Raw landing text files read back into exactly the line tables they were written from."""

import os
import tempfile
from collections import defaultdict

from cinereview.sources.tables import Tables
from cinereview.sources.text_files import read_landing_text
from tests.conftest import data_dir


def write_files(table_rows, folder):
    by_file = defaultdict(list)
    for f, n, line in table_rows:
        by_file[f].append((n, line))
    for f, rows in by_file.items():
        with open(os.path.join(folder, f), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(rows)))


def test_round_trip_with_many_splits_per_file(spark):
    t = Tables(spark, data_dir("sf0.01"))
    for table in (t.rating_lines, t.review_lines):
        want = sorted(tuple(r) for r in table.collect())
        folder = tempfile.mkdtemp(prefix="landing-text-")
        write_files(want, folder)
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        try:
            df = read_landing_text(spark, folder)
            assert df.rdd.getNumPartitions() > len({r[0] for r in want})
            got = sorted(tuple(r) for r in df.collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert got == want


def test_readers_match_the_line_table_parsers(spark):
    from cinereview.sources import landing, readers
    from tests.oracle import rows_of_spark

    t = Tables(spark, data_dir("odd"))
    cases = [
        (t.rating_lines, readers.read_ratings,
         landing.parse_rating_lines(t.rating_lines).select("user_id", "movie_id", "rating", "ts")),
        (t.movie_lines, readers.read_movies,
         landing.parse_movie_lines(t.movie_lines).select("movie_id", "title", "genres")),
        (t.user_lines, readers.read_users, landing.parse_user_lines(t.user_lines)),
        (t.review_lines, readers.read_reviews,
         landing.parse_review_lines(t.review_lines).select(*landing.REVIEW_FIELDS)),
    ]
    for table, reader, want in cases:
        folder = tempfile.mkdtemp(prefix="landing-text-")
        write_files([tuple(r) for r in table.collect()], folder)
        files = sorted(os.path.join(folder, f) for f in os.listdir(folder))
        got = reader(spark, *files)
        assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(want), key=repr)


def test_stopword_file_takes_first_tab_field(spark):
    from cinereview.sources.readers import read_stopwords

    # A stop-word file made up for the test.
    folder = tempfile.mkdtemp(prefix="stopwords-")
    path = os.path.join(folder, "stopwords.txt")
    with open(path, "w", encoding="utf-8") as out:
        out.write("và\nrất\tnote\nhôm nay\nvà\n")
    assert [r[0] for r in read_stopwords(spark, path).collect()] == ["và", "rất", "hôm nay", "và"]


def test_delimited_writer(spark):
    from cinereview.sources.sinks import write_delimited
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a", None, 2), (None, "x", 1)], "p string, q string, n int")  # made-up rows
    out = os.path.join(tempfile.mkdtemp(prefix="delim-"), "out")
    write_delimited(df, out, ["p", "q", "n"], order=[F.asc("n")])
    assert [r[0] for r in spark.read.text(out).collect()] == [";x;1", "a;;2"]
