"""The command line runs the nightly reports from raw text files and shows a job."""

import os
import tempfile
from collections import defaultdict

from cinereview.cli import main
from cinereview.plans import ingest
from cinereview.sources import landing
from cinereview.sources.tables import Tables
from tests.conftest import data_dir


def _write(rows, folder):
    by_file = defaultdict(list)
    for f, n, line in rows:
        by_file[f].append((n, line))
    paths = []
    for f, lines in by_file.items():
        path = os.path.join(folder, f)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(lines)))
        paths.append(path)
    return sorted(paths)


def test_nightly_from_text_files(spark, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="cli-")
    args = []
    for kind, table in (("rating", t.rating_lines), ("movie", t.movie_lines), ("user", t.user_lines),
                        ("review", t.review_lines)):
        args += [f"--{kind}-files", *_write([tuple(r) for r in table.collect()], folder)]
    sw = os.path.join(folder, "stopwords.txt")
    with open(sw, "w", encoding="utf-8") as out:
        out.write("\n".join(r[0] for r in t.stopwords.collect()))
    out_root = os.path.join(folder, "out")
    assert main(["nightly", *args, "--stopword-files", sw, "--out", out_root]) == 0
    assert os.path.isdir(os.path.join(out_root, "movie_rating_report"))
    assert os.path.isdir(os.path.join(out_root, "review_word_label_report", "words"))
    assert "category_top_words_report" in capsys.readouterr().out
    # A second run into the same root is refused.
    try:
        main(["nightly", *args, "--stopword-files", sw, "--out", out_root])
        raise AssertionError("expected a refusal")
    except FileExistsError:
        pass


def test_show_job(spark, capsys):
    assert main(["show", "reviews_per_aspect", "--tables", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "num_reviews" in capsys.readouterr().out
    assert main(["show", "no_such_job", "--tables", data_dir("sf0.001")]) == 2


def test_ingest_command_loads_each_file_once(spark, capsys):
    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="cli-ingest-") + "/ratings"
    assert main(["ingest", "ratings", "--table", root, "--tables", base]) == 0
    assert main(["ingest", "ratings", "--table", root, "--tables", base]) == 0
    t = Tables(spark, base)
    loaded = ingest.read_loaded(spark, root, ingest.RATING_SCHEMA).count()
    assert loaded == landing.parse_rating_lines(t.rating_lines).count()
    assert "ratings_0000.txt" in capsys.readouterr().out
