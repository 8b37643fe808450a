"""Streaming jobs: final results equal the batch statements, also across stops and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cinereview import jobs
from cinereview.sources.tables import Tables
from cinereview.streaming import queries as S
from cinereview.streaming.sinks import ROWS_PER_PARTITION, latest_per_key, run_to_end
from cinereview.streaming.sources import stream_folder
from cinereview.streaming.visits import STREAMING_RATER_VISITS_SQL, joined_visits, rating_visits, run_rater_visits
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = {
    "streaming_movie_rating_stats": (jobs.streaming_movie_rating_stats, S.STREAMING_MOVIE_RATING_STATS_SQL),
    "streaming_daily_movie_ratings": (jobs.streaming_daily_movie_ratings, S.STREAMING_DAILY_MOVIE_RATINGS_SQL),
    "streaming_rating_dedup": (jobs.streaming_rating_dedup, S.STREAMING_RATING_DEDUP_SQL),
    "streaming_frequent_words": (jobs.streaming_frequent_words, S.STREAMING_FREQUENT_WORDS_SQL),
    "streaming_reviews_per_aspect": (jobs.streaming_reviews_per_aspect, S.STREAMING_REVIEWS_PER_ASPECT_SQL),
    "streaming_rating_line_ingest": (jobs.streaming_rating_line_ingest, S.STREAMING_RATING_LINE_INGEST_SQL),
    "streaming_rater_visits": (jobs.streaming_rater_visits, STREAMING_RATER_VISITS_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_result_equals_batch(spark, data, name):
    job, sql = CASES[name]
    base = data_dir(data)
    assert_same(job(spark, base), duck(base), sql)


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` Parquet files named in arrival order; return their paths."""
    staging = tempfile.mkdtemp(prefix="split-")
    df.repartition(n).write.parquet(os.path.join(staging, "all"))
    parts = sorted(p for p in os.listdir(os.path.join(staging, "all")) if p.endswith(".parquet"))
    return [os.path.join(staging, "all", p) for p in parts]


def test_resume_after_stop_counts_every_row_once(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    files = _split_into_files(t.ratings, None, 4)
    landing_dir = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-") + "/q"
    for f in files[:2]:
        shutil.copy(f, landing_dir)
    first = S.run_movie_rating_stats(spark, stream_folder(spark, landing_dir, t.ratings, 1), t.movies, root)
    assert first.agg(F.sum("total_ratings")).collect()[0][0] < t.ratings.count()
    # The job stopped; more files land; the same checkpoint resumes, twice.
    for f in files[2:]:
        shutil.copy(f, landing_dir)
    S.run_movie_rating_stats(spark, stream_folder(spark, landing_dir, t.ratings, 1), t.movies, root)
    final = S.run_movie_rating_stats(spark, stream_folder(spark, landing_dir, t.ratings, 1), t.movies, root)
    assert_same(final, duck(base), S.STREAMING_MOVIE_RATING_STATS_SQL)


def test_dedup_across_batches_and_restarts(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    files = _split_into_files(t.ratings.unionAll(t.ratings), None, 3)
    landing_dir = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-") + "/q"
    shutil.copy(files[0], landing_dir)
    S.run_rating_dedup(spark, stream_folder(spark, landing_dir, t.ratings, 1), root)
    for f in files[1:]:
        shutil.copy(f, landing_dir)
    final = S.run_rating_dedup(spark, stream_folder(spark, landing_dir, t.ratings, 1), root)
    assert_same(final, duck(base), S.STREAMING_RATING_DEDUP_SQL)


def test_watermark_drops_rows_too_far_behind(spark):
    # Rating rows made up for the test.
    day = 86400
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint"
    # Spark compares a batch's rows with the watermark set by the batches
    # before it, so the late row comes after two batches have moved it.
    batches = [
        [(1, 7, 4.0, 10 * day + 5), (2, 7, 2.0, 10 * day + 6)],
        [(4, 7, 3.0, 9 * day + 1), (5, 7, 1.0, None)],  # one day behind: kept; null ts: left out
        [(3, 7, 5.0, 1 * day)],  # nine days behind the latest time seen: dropped
    ]
    landing_dir = tempfile.mkdtemp(prefix="landing-")
    for i, rows in enumerate(batches):
        folder = os.path.join(landing_dir, f"b{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        # Files are picked up oldest first; give each batch its own arrival time.
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_000_000 + i * 100, 1_000_000 + i * 100))
    like = spark.createDataFrame([], schema)
    stream = spark.readStream.schema(like.schema).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true"
    ).parquet(landing_dir)
    root = tempfile.mkdtemp(prefix="stream-") + "/q"
    got = {
        (r["day"].toordinal(), r["total_ratings"])
        for r in S.run_daily_ratings_watermarked(spark, stream, root, delay="2 days").collect()
    }
    import datetime

    epoch = datetime.date(1970, 1, 1).toordinal()
    assert got == {(epoch + 10, 2), (epoch + 9, 1)}


def test_late_rows_join_visits_across_restarts(spark):
    # Rating rows made up for the test; the last batch closes the gap between two visits.
    user = 2**60
    batches = [
        [(user, 1, 4.0, 1000), (user, 1, 4.0, 1000), (user, 2, 1.0, 1180), (7, 1, 3.0, 5), (None, 1, 3.0, 5)],
        [(user, 3, 2.0, 900), (user, 3, 2.0, None)],
        [(user, 1, 5.0, 1090)],
    ]
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint"
    like = spark.createDataFrame([], schema)
    landing_dir, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-") + "/q"
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing_dir)
        found = run_rater_visits(spark, stream_folder(spark, landing_dir, like), root, gap=100)
        seen.append({tuple(r)[1:] for r in found.where(F.col("user_id") == user).collect()})
    assert seen[0] == {(1000, 1000, 2, 1), (1180, 1180, 1, 1)}
    assert seen[1] == {(900, 900, 1, 1), (1000, 1000, 2, 1), (1180, 1180, 1, 1)}
    assert seen[2] == {(900, 900, 1, 1), (1000, 1180, 4, 2)}
    assert {tuple(r) for r in found.where("user_id = 7").collect()} == {(7, 5, 5, 1, 1)}


def test_visits_are_grouped_by_spark_alone(spark):
    # Rating rows made up for the test: many raters with two visits each.
    rows = spark.range(40_000).selectExpr("id % 20000 AS user_id", "id AS movie_id", "3.0D AS rating", "id DIV 20000 * 1000 AS ts")
    found = joined_visits(rating_visits(rows), 100)
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()
    assert found.count() == 40_000
    assert found.agg(F.sum("ratings"), F.sum(F.size("movies")), F.max("last_ts")).first() == (40_000, 40_000, 1000)


def test_a_large_table_is_spread_over_more_state_partitions(spark):
    landing_dir, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-") + "/q"
    rows = spark.createDataFrame([(1, 1, 4.0, 1000)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    rows.write.mode("append").parquet(landing_dir)
    found = S.run_daily_movie_ratings(spark, stream_folder(spark, landing_dir, rows), root, waiting_rows=40 * ROWS_PER_PARTITION)
    assert found.count() == 1
    parts = [p for p in os.listdir(f"{root}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == max(40, spark.sparkContext.defaultParallelism)


def test_watermarked_days_are_spread_over_more_state_partitions(spark):
    landing_dir, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-") + "/q"
    rows = spark.createDataFrame([(1, 1, 4.0, 1000)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    rows.write.mode("append").parquet(landing_dir)
    found = S.run_daily_ratings_watermarked(spark, stream_folder(spark, landing_dir, rows), root, waiting_rows=40 * ROWS_PER_PARTITION)
    assert found.count() == 1
    parts = [p for p in os.listdir(f"{root}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == max(40, spark.sparkContext.defaultParallelism)


def test_a_large_file_is_read_by_several_tasks(spark):
    landing_dir, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    rows = spark.range(5_000_000).select(F.xxhash64("id").alias("movie_id"))
    rows.coalesce(1).write.option("parquet.block.size", 4 << 20).mode("append").parquet(landing_dir)
    cores, seen = spark.conf.get("spark.sql.files.minPartitionNum", None), []
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        run_to_end(stream_folder(spark, landing_dir, rows), f"{root}/q", lambda batch, _: seen.append(batch.rdd.getNumPartitions()), "append")
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if cores is None else spark.conf.set("spark.sql.files.minPartitionNum", cores)
    assert seen[0] > 1


def test_published_rows_are_dealt_out_before_they_are_grouped(spark):
    changes = spark.createDataFrame([(1, 4.0, 9), (1, 5.0, 10), (None, 3.0, 2)], "movie_id long, avg_rating double, batch_id int")
    latest = latest_per_key(changes, ["movie_id"], ["avg_rating"])
    assert sorted(latest.collect(), key=str) == [(1, 5.0), (None, 3.0)]
    plan = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and plan.index("partial_max_by") < plan.index("Exchange")


def test_repeats_are_found_without_counting_the_state(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    landing_dir, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    rows = spark.createDataFrame([(1, 1, 4.0, 1000)] * 2, "user_id bigint, movie_id bigint, rating double, ts bigint")
    rows.write.mode("append").parquet(landing_dir)
    before, seen = spark.conf.get(key, None), []
    stream = S.rating_dedup_stream(stream_folder(spark, landing_dir, rows))
    run_to_end(stream, f"{root}/q", lambda batch, _: seen.append((batch.sparkSession.conf.get(key), batch.count())), "append")
    assert seen[0] == ("false", 1)
    assert spark.conf.get(key, None) == before
