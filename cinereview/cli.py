"""Command line: run the nightly reports, or show any job's result.

    python -m cinereview nightly --tables DIR --out DIR
    python -m cinereview nightly --rating-files F... --movie-files F... --user-files F...
                                 --review-files F... --stopword-files F... --out DIR
    python -m cinereview report NAME (--tables DIR | --rating-files F... and so on) --out DIR
    python -m cinereview [--state DIR] show JOB --tables DIR [--rows N]
    python -m cinereview ingest ratings|reviews --table ROOT (--tables DIR | --files F...)

``--tables`` names a folder of Parquet tables (``rating_lines.parquet`` and so
on); the ``--*-files`` options name raw landing text files instead. Submit
with ``spark-submit`` on a cluster; ``--master`` is for local runs. Streaming,
merge and ingest jobs run with ``--state`` go on where their last run stopped.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview import jobs
from cinereview.plans import ingest
from cinereview.plans.reports import REPORTS, Parsed, run_report, run_reports
from cinereview.session import build_session
from cinereview.sources.readers import read_stopwords
from cinereview.sources.tables import Tables
from cinereview.sources.text_files import read_landing_text, read_text_tree

#: Option prefix of the raw text files of each landing table.
FILE_KINDS = {"rating_lines": "rating", "movie_lines": "movie", "user_lines": "user", "review_lines": "review", "stopwords": "stopword"}


def _inputs(spark: SparkSession, args: argparse.Namespace, tables: Sequence[str]) -> dict[str, DataFrame] | None:
    """The named landing tables, from the table folder or from text files; None if files are missing."""
    if args.tables:
        return {table: getattr(Tables(spark, args.tables), table) for table in tables}
    files = {table: getattr(args, f"{FILE_KINDS[table]}_files") for table in tables}
    missing = [FILE_KINDS[table] for table in tables if not files[table]]
    if missing:
        print(f"give --tables or the --*-files options; missing: {', '.join(missing)}", file=sys.stderr)
        return None
    return {table: (read_stopwords if table == "stopwords" else read_text_tree)(spark, *paths) for table, paths in files.items()}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cinereview")
    p.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    p.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    p.add_argument("--state", help="shared folder in which jobs keep their progress between runs")
    sub = p.add_subparsers(dest="command", required=True)

    n = sub.add_parser("nightly", help="run every report job into new folders under --out")
    one = sub.add_parser("report", help="run one report job into a new folder under --out")
    one.add_argument("name", choices=sorted(REPORTS))
    for command in (n, one):
        command.add_argument("--tables", help="folder of Parquet landing tables and the stop-word table")
        for kind in FILE_KINDS.values():
            command.add_argument(f"--{kind}-files", nargs="+", default=[], help=f"raw {kind} text files")
        command.add_argument("--out", required=True, help="output root; no target folder may exist yet")

    i = sub.add_parser("ingest", help="append landing files to a fact table, each file exactly once")
    i.add_argument("kind", choices=("ratings", "reviews"))
    i.add_argument("--table", required=True, help="root folder of the managed fact table")
    src = i.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder holding rating_lines.parquet / review_lines.parquet")
    src.add_argument("--files", nargs="+", help="raw landing text files")

    s = sub.add_parser("show", help="print the first rows of one job's result")
    s.add_argument("job", help="job name, e.g. movie_rating_stats")
    s.add_argument("--tables", required=True, help="folder of Parquet tables")
    s.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.state:
        spark.conf.set("spark.cinereview.state.dir", args.state)
    if args.command == "show":
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            print(f"unknown job: {args.job}", file=sys.stderr)
            return 2
        job(spark, args.tables).show(args.rows, truncate=False)
        return 0

    if args.command == "ingest":
        name = "rating_lines" if args.kind == "ratings" else "review_lines"
        lines = Tables(spark, args.tables).table(name) if args.tables else read_landing_text(spark, *args.files, whole_path=True)
        load = ingest.ingest_rating_files if args.kind == "ratings" else ingest.ingest_review_files
        given = lines.select("file").distinct()
        ledger = load(spark, args.table, lines)
        ledger.join(given, "file").orderBy("file").show(1000, truncate=False)
        ledger.agg(F.count("file").alias("files loaded so far"), F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected")).show()
        return 0

    inputs = _inputs(spark, args, REPORTS[args.name].inputs if args.command == "report" else list(FILE_KINDS))
    if inputs is None:
        return 2
    if args.command == "report":
        run_report(spark, args.name, Parsed.from_landing(**inputs), args.out).show(truncate=False)
    else:
        run_reports(spark, **inputs, out_root=args.out).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
