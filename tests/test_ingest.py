"""Merges and file loads: results match SQL, and re-runs or stops never add a file twice."""

import tempfile

from pyspark.sql import functions as F

from cinereview import jobs
from cinereview.plans import ingest
from cinereview.sources import snapshots
from cinereview.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of_spark


def test_ingest_queries_match_sql(spark):
    for name in ("sf0.01", "odd"):
        base = data_dir(name)
        con = duck(base)
        assert_same(jobs.upsert_movies(spark, base), con, ingest.UPSERT_MOVIES_SQL)
        assert_same(jobs.upsert_users(spark, base), con, ingest.UPSERT_USERS_SQL)
        assert_same(jobs.ingest_rating_files(spark, base), con, ingest.INGEST_RATING_FILES_SQL)
        assert_same(jobs.ingest_review_files(spark, base), con, ingest.INGEST_REVIEW_FILES_SQL)
        assert_same(
            jobs.incremental_movie_rating_stats(spark, base), con, ingest.INCREMENTAL_MOVIE_RATING_STATS_SQL
        )


def test_upsert_is_idempotent(spark):
    t = Tables(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="users-") + "/t"
    snapshots.commit(t.users, root)
    ingest.merge_into_snapshot(spark, root, t.user_lines, ingest.upsert_users)
    once = sorted(rows_of_spark(snapshots.read_current(spark, root)), key=repr)
    ingest.merge_into_snapshot(spark, root, t.user_lines, ingest.upsert_users)
    assert sorted(rows_of_spark(snapshots.read_current(spark, root)), key=repr) == once
    assert snapshots.current_version(spark, root) == 3


def test_uncommitted_snapshot_is_skipped(spark):
    root = tempfile.mkdtemp(prefix="snap-") + "/t"
    snapshots.commit(spark.range(3), root)
    # A folder left by a stopped write: no _SUCCESS marker.
    spark.range(10).write.parquet(root + "/version=000002")
    import os

    os.remove(root + "/version=000002/_SUCCESS")
    assert snapshots.read_current(spark, root).count() == 3
    assert snapshots.commit(spark.range(5), root) == 3
    assert snapshots.read_current(spark, root).count() == 5


def test_each_rating_file_lands_once_across_restarts(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    lines = t.rating_lines
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    root = str(tmp_path / "t")
    ingest.ingest_rating_files(spark, root, lines.where(F.col("file") == files[0]))
    # A run stopped after its rows but before its ledger was complete:
    ingest.ingest_rating_files(spark, root, lines.where(F.col("file") == files[1]))
    (tmp_path / "t/ledger/version=000002/_SUCCESS").unlink()
    assert [r["file"] for r in ingest.read_ledger(spark, root).collect()] == files[:1]
    # Restart with everything, then once more.
    ingest.ingest_rating_files(spark, root, lines)
    ledger = ingest.ingest_rating_files(spark, root, lines)
    assert sorted(r["file"] for r in ledger.collect()) == files
    assert sorted(p.name for p in (tmp_path / "t/data").iterdir()) == [f"version=00000{n}" for n in (1, 2, 3)]
    sql = f"SELECT user_id, movie_id, rating, ts FROM ({ingest.landing.PARSE_RATING_LINES_SQL})"
    assert_same(ingest.read_loaded(spark, root, ingest.RATING_SCHEMA), duck(data_dir("sf0.01")), sql)
    rejected = ingest.read_quarantine(spark, root).count()
    assert rejected == jobs.rejected_lines(spark, data_dir("sf0.01")).where("source = 'rating'").count()


def test_folding_twice_changes_nothing(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    root = tempfile.mkdtemp(prefix="state-") + "/t"
    snapshots.commit(ingest.initial_rating_state(t.ratings), root)
    ingest.fold_into_snapshot(spark, root, t.rating_lines.where(F.col("file") <= "ratings_0001.txt"))
    ingest.fold_into_snapshot(spark, root, t.rating_lines)
    ingest.fold_into_snapshot(spark, root, t.rating_lines)
    got = ingest.rating_state_stats(snapshots.read_current(spark, root), t.movies)
    assert_same(got, duck(base), ingest.INCREMENTAL_MOVIE_RATING_STATS_SQL)


def test_quarantine_table_holds_exactly_the_rejected_lines(spark):
    from cinereview.sources import landing

    t = Tables(spark, data_dir("odd"))
    lines = {"rating": t.rating_lines, "movie": t.movie_lines, "user": t.user_lines, "review": t.review_lines}
    path = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    landing.write_quarantine(lines, path)
    got = spark.read.parquet(path).select("source", "file", "line_no", "line", "reason")
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(landing.rejected_lines(lines)), key=repr)
    kept = landing.parse_rating_lines(t.rating_lines).count()
    assert kept + got.where("source = 'rating'").count() == t.rating_lines.count()
