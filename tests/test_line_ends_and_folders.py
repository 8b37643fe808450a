"""Hand-worked cases: characters that end a line only elsewhere, ids, hot keys and folder tables. All rows are made up."""

from cinereview.plans import approx, ingest, quality
from cinereview.sources import landing
from cinereview.sources.text_files import read_landing_text
from cinereview.streaming.sources import stream_table


def test_line_separators_belong_to_the_line(spark):
    lines = spark.createDataFrame([("f", 1, "1,2,3.0,\x85"), ("f", 2, "1,2,3.0,4 "), ("f", 3, " 1, 2, 3.0, 4 ")], "file string, line_no long, line string")
    parsed = landing.parse_rating_lines(lines).collect()
    assert [(r.user_id, r.movie_id, r.rating) for r in parsed if r.ts == 4] == [(1, 2, 3.0)]


def test_empty_ids_are_counted(spark):
    reviews = spark.createDataFrame([("", "A"), ("1", "A"), ("1", "A"), (None, "A")], "id string, category string")
    assert [tuple(r) for r in approx.approx_reviews_per_category(reviews).collect()] == [("A", 2.0)]


def test_unknown_keys(spark):
    ratings = spark.createDataFrame([(1, 9), (1, 9), (2, 9), (None, 9), (1, 5), (7, None), (None, None)], "user_id long, movie_id long")
    known = spark.createDataFrame([(5, 1), (None, None)], "movie_id long, user_id long")
    movies = {r.movie_id: (r.total_ratings, r.distinct_users) for r in quality.unknown_movie_ratings(ratings, known).collect()}
    assert movies == {9: (4, 2), None: (2, 1)}
    users = {r.kind: (r.ratings, r.distinct_users) for r in quality.unknown_user_ratings(ratings, known).collect()}
    assert users == {"null_user": (2, 0), "unknown_user": (2, 2)}


def test_streams_read_folder_tables_by_uri(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(f"{tmp_path}/t.parquet")
    for i, base in enumerate((str(tmp_path), f"file://{tmp_path}")):
        query = stream_table(spark, base, "t").writeStream.format("memory").queryName(f"folder_{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"folder_{i}").count() == 30


def test_files_of_one_name_in_two_folders_both_load(spark, tmp_path):
    root = str(tmp_path / "facts")
    for day, lines in (("d1", "1,2,3.0,4\n1,3,3.0,4"), ("d2", "5,2,3.0,4"), ("d1", None)):
        (tmp_path / day).mkdir(exist_ok=True)
        file = tmp_path / day / "ratings.txt"
        if lines:
            file.write_text(lines)
        ingest.ingest_rating_files(spark, root, read_landing_text(spark, str(file), whole_path=True))
    assert ingest.read_loaded(spark, root, ingest.RATING_SCHEMA).count() == 3
