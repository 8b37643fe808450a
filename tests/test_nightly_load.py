"""One load of four tables: seen as a whole, resumed after a stop, harmless to repeat. All lines are made up for the test."""

import tempfile

import pytest

from cinereview.plans import nightly_load
from cinereview.plans.nightly_load import nightly_load as load
from cinereview.plans.nightly_load import read_stored, start_store
from cinereview.sources import snapshots

STORED = {
    "movies": ([(1, "Fog", ["Drama"]), (2, "Sea", None)], "movie_id long, title string, genres array<string>"),
    "users": ([(1, "M", 30, None, "00001")], "user_id long, gender string, age int, occupation int, zip_code string"),
    "ratings": ([(1, 1, 4.0, 0)], "user_id long, movie_id long, rating double, ts long"),
    "reviews": ([("1", "good", "GENERAL", "HOTEL", "positive")], "id string, review string, category string, aspect string, sentiment string"),
}
FIRST = {
    "movies": ["1, Fog, Drama", "2, Sea, War|War", "3, New, Drama", "bad"],
    "users": ["1, M, 31", "2, F, 20, 1, 00002"],
    "ratings": ["1, 3, 5, 9", "1, 3, 5, 9", "x, y"],
    "reviews": ["2;bad;GENERAL;HOTEL;negative", ""],
}
SUMMARY = {("movies", 2, 1, 1, 3), ("users", 1, 1, 1, 2), ("ratings", 1, 2, 0, 3), ("reviews", 1, 1, 0, 2)}


def lines_of(spark, files):
    """{table: [line]} per file name -> landing tables."""
    return {
        name: spark.createDataFrame([(f, i + 1, line) for f, tables in files.items() for i, line in enumerate(tables.get(name, []))], "file string, line_no long, line string")
        for name in STORED
    }


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="nightly-load-") + "/store"
    start_store(spark, root, {name: spark.createDataFrame(*table) for name, table in STORED.items()})
    return root


def contents(spark, root):
    return {name: sorted(map(str, read_stored(spark, root, name).collect())) for name in (*STORED, "loaded_files", "rejected_lines")}


def test_loads_once_and_then_only_new_files(spark, store):
    lines = lines_of(spark, {"a.txt": FIRST})
    assert {tuple(r) for r in load(spark, store, lines).collect()} == SUMMARY
    first = contents(spark, store)
    assert [r.reason for r in read_stored(spark, store, "rejected_lines").orderBy("source").collect()] == ["fields", "fields", "blank"]
    release = snapshots.current_version(spark, f"{store}/releases")
    assert {tuple(r)[:4] for r in load(spark, store, lines).collect()} == {(name, after, 0, 0) for name, _, _, _, after in SUMMARY}
    assert contents(spark, store) == first and snapshots.current_version(spark, f"{store}/releases") == release
    start_store(spark, store, {})
    more = load(spark, store, lines_of(spark, {"a.txt": FIRST, "b.txt": {"ratings": ["2, 1, 3, 7"], "movies": ["3, Newer, Drama"]}})).collect()
    assert {tuple(r) for r in more} == {("movies", 3, 0, 1, 3), ("users", 2, 0, 0, 2), ("ratings", 3, 1, 0, 4), ("reviews", 2, 0, 0, 2)}


@pytest.mark.parametrize("stop_at", (1, 5, 7))
def test_a_stop_shows_nothing_and_the_next_run_loads_everything(spark, store, monkeypatch, stop_at):
    lines, before, commit, written = lines_of(spark, {"a.txt": FIRST}), contents(spark, store), snapshots.commit, []

    def stopping(df, root):
        written.append(root)
        if len(written) == stop_at:
            raise RuntimeError("stopped")
        return commit(df, root)

    monkeypatch.setattr(nightly_load.snapshots, "commit", stopping)
    with pytest.raises(RuntimeError):
        load(spark, store, lines)
    assert contents(spark, store) == before
    monkeypatch.undo()
    assert {tuple(r) for r in load(spark, store, lines).collect()} == SUMMARY
    assert len(contents(spark, store)["ratings"]) == 3
