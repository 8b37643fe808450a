"""Parsing raw landing lines into typed rows, with a quarantine of rejected lines.

A landing table has one row per text line: ``file``, ``line_no`` (1-based, the
file's order) and ``line``. Each parser first *classifies* every line, adding
the parsed fields and a ``reason`` that is null for kept lines and one of
'blank', 'fields' or 'number' for rejected ones. The typed tables, the
quarantine (``rejected_lines``) and the per-file summary are all projections
of that one classification, so kept and rejected lines always partition the
input. Everything is row-local column expressions except the "latest line per
key wins" step for dimensions, which is a single partially-aggregated
``max_by`` per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinereview.functions.numbers import parse_double, parse_int, parse_long
from cinereview.operators.aggregate import latest_per_key
from cinereview.functions.text import trim_edges

# Rejection reasons, checked in this order.
BLANK = "blank"
FIELDS = "fields"
NUMBER = "number"

# A movie line: id before the first comma, genres after the last, title between.
MOVIE_LINE_PATTERN = r"(?s)^([^,]*),(.*),([^,]*)\z"

def _with_fields(lines: DataFrame, nfields: int) -> DataFrame:
    """Lines with the trimmed text ``_t``, the field count ``_n`` and trimmed fields ``_f0``...

    The line is split on ',' after trailing empty fields are dropped; an empty
    line has zero fields. Each step is its own projection: Catalyst keeps
    projections apart when merging them would repeat the split for every
    field, so the split runs once per line.
    """
    t = lines.select("*", trim_edges("line").alias("_t"))
    p = t.select("*", F.split(F.regexp_replace("_t", r",+\z", ""), ",", -1).alias("_parts"))
    fields = [trim_edges(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(nfields)]
    n = F.when(F.col("_t") == "", F.lit(0)).otherwise(F.size("_parts")).alias("_n")
    return p.select("*", n, *fields).drop("_parts")


def _parsed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once even when a filter uses it.

    A filter on parsed columns (such as ``reason IS NULL``) would otherwise be
    pushed below the parsing projections with the parse expressions inlined,
    parsing every line twice. Filters are not pushed below a generator onto
    the columns it produces, so the row is emitted through ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


# --------------------------------------------------------------------------- ratings


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every rating line with its parsed fields and rejection reason.

    Layout ``user_id, movie_id, rating, ts``. A line needs four fields after
    trailing empty ones are dropped, an integer movie id and a finite decimal
    rating. Extra fields are ignored and there is no range check; user id and
    timestamp become null when they do not parse.
    """
    df = _with_fields(lines.select("file", "line_no", "line"), 4).select(
        "file",
        "line_no",
        "line",
        "_t",
        "_n",
        parse_long("_f0").alias("user_id"),
        parse_long("_f1").alias("movie_id"),
        parse_double("_f2").alias("rating"),
        parse_long("_f3").alias("ts"),
    )
    reason = (
        F.when(F.col("_t") == "", BLANK)
        .when(F.col("_n") < 4, FIELDS)
        .when(F.col("movie_id").isNull() | F.col("rating").isNull(), NUMBER)
    )
    return _parsed_once(df.withColumn("reason", reason).drop("_n", "_t"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings, one per kept line, keyed by (file, line_no); malformed lines dropped."""
    return classify_rating_lines(lines).where(F.col("reason").isNull()).select(
        "file", "line_no", "user_id", "movie_id", "rating", "ts"
    )


# --------------------------------------------------------------------------- movies


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Every movie line with its parsed fields and rejection reason.

    The id is before the first comma and the genres after the last, so titles
    may hold commas. Genres are split on '|' with trailing empty items dropped
    and each item trimmed: empty text gives [''], text of only '|' gives [].
    """
    t = lines.select("file", "line_no", "line", trim_edges("line").alias("_t"))
    parts = t.select(
        "*",
        F.col("_t").rlike(MOVIE_LINE_PATTERN).alias("_shaped"),
        trim_edges(F.regexp_extract("_t", MOVIE_LINE_PATTERN, 1)).alias("_id"),
        trim_edges(F.regexp_extract("_t", MOVIE_LINE_PATTERN, 2)).alias("_title"),
        trim_edges(F.regexp_extract("_t", MOVIE_LINE_PATTERN, 3)).alias("_g"),
    )
    stripped = parts.select("*", F.regexp_replace("_g", r"\|+\z", "").alias("_gs"))
    genres = (
        F.when(F.col("_g") == "", F.array(F.lit("")))
        .when(F.col("_gs") == "", F.array().cast("array<string>"))
        .otherwise(F.transform(F.split("_gs", r"\|", -1), lambda g: trim_edges(g)))
    )
    shaped = F.col("_shaped")
    df = stripped.select(
        "file",
        "line_no",
        "line",
        F.when(shaped, parse_long("_id")).alias("movie_id"),
        F.when(shaped, F.col("_title")).alias("title"),
        F.when(shaped, genres).alias("genres"),
        (F.col("_t") == "").alias("_blank"),
        shaped,
    )
    reason = (
        F.when(F.col("_blank"), BLANK)
        .when(~F.col("_shaped"), FIELDS)
        .when(F.col("movie_id").isNull(), NUMBER)
    )
    return _parsed_once(df.withColumn("reason", reason).drop("_blank", "_shaped"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per movie id: the valid line latest by (file name, line_no) wins.

    The winner is picked with ``max_by`` in a partially aggregated groupBy, so
    a movie id on many lines is reduced inside each task before the shuffle.
    """
    valid = classify_movie_lines(lines).where(F.col("reason").isNull())
    return latest_per_key(valid, "movie_id", ["file", "line_no"], ["title", "genres", "file", "line_no"])


# --------------------------------------------------------------------------- users


def classify_user_lines(lines: DataFrame) -> DataFrame:
    """Every user line with the attributes it supplies and its rejection reason.

    Layout ``user_id, gender, age, occupation, zip_code``. A line supplies
    gender with at least 2 fields, age or occupation when that field is an
    integer, and zip code with at least 5 fields. A line with a bad id or fewer
    than 2 fields supplies nothing and is rejected.
    """
    n = F.col("_n")
    df = _with_fields(lines.select("file", "line_no", "line"), 5).select(
        "file",
        "line_no",
        "line",
        "_t",
        "_n",
        parse_long("_f0").alias("user_id"),
        F.when(n >= 2, F.col("_f1")).alias("gender"),
        parse_int("_f2").alias("age"),
        parse_int("_f3").alias("occupation"),
        F.when(n >= 5, F.col("_f4")).alias("zip_code"),
    )
    reason = (
        F.when(F.col("_t") == "", BLANK)
        .when(F.col("_n") < 2, FIELDS)
        .when(F.col("user_id").isNull(), NUMBER)
    )
    return _parsed_once(df.withColumn("reason", reason).drop("_n", "_t"))


USER_ATTRIBUTES = ("gender", "age", "occupation", "zip_code")


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """One row per user id, each attribute from the latest line that supplies it.

    Latest means greatest file name, then line_no. A line with a bad age still
    supplies its gender, so every attribute takes its own ``max_by`` whose
    ordering is null on lines that do not supply it.
    """
    valid = classify_user_lines(lines).where(F.col("reason").isNull())
    order = F.struct("file", "line_no")
    aggs = [
        F.max_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in USER_ATTRIBUTES
    ]
    out = valid.groupBy("user_id").agg(*aggs)
    any_attr = reduce(lambda x, y: x | y, [F.col(a).isNotNull() for a in USER_ATTRIBUTES])
    return out.where(any_attr).select("user_id", *USER_ATTRIBUTES)


# --------------------------------------------------------------------------- reviews

REVIEW_FIELDS = ("id", "review", "category", "aspect", "sentiment")


def classify_review_lines(lines: DataFrame) -> DataFrame:
    """Every review line split on ';' into five fields; only the empty line is rejected.

    Quotes have no meaning and nothing is trimmed; a missing or empty field is
    null and fields after the fifth are ignored, so a ';' inside review text
    shifts the later fields.
    """
    parts = F.split(F.col("line"), ";", -1)
    fields = [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(REVIEW_FIELDS)]
    reason = F.when(F.col("line") == "", BLANK)
    return lines.select("file", "line_no", "line", *fields, reason.alias("reason"))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Annotation rows, one per non-empty line, keyed by (file, line_no)."""
    return classify_review_lines(lines).where(F.col("reason").isNull()).select(
        "file", "line_no", *REVIEW_FIELDS
    )


# --------------------------------------------------------------------------- quarantine

_CLASSIFIERS = {
    "rating": classify_rating_lines,
    "movie": classify_movie_lines,
    "user": classify_user_lines,
    "review": classify_review_lines,
}


def rejected_lines(landing: dict[str, DataFrame]) -> DataFrame:
    """Every landing line its parser rejects, with the source and reason.

    ``landing`` maps a source name ('rating', 'movie', 'user', 'review') to its
    landing-line table. Lines that parse never appear, so each source's kept
    and rejected lines together are exactly its lines.
    """
    parts = [
        _CLASSIFIERS[src](df)
        .where(F.col("reason").isNotNull())
        .select(F.lit(src).alias("source"), "file", "line_no", "line", "reason")
        for src, df in landing.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(landing: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every rejected landing line to a quarantine table at ``path``, partitioned by source, and return the table.

    Fails if ``path`` exists. Valid lines are unaffected and keep loading
    through the parsers; the quarantine keeps the rest, with the reason.
    """
    rejected = rejected_lines(landing)
    rejected.write.mode("errorifexists").partitionBy("source").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def landing_file_summary(landing: dict[str, DataFrame]) -> DataFrame:
    """Per (source, file): lines read, rows kept and lines rejected."""
    parts = [
        _CLASSIFIERS[src](df)
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"))
        .select(F.lit(src).alias("source"), "file", "lines", "rejected")
        for src, df in landing.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "source", "file", "lines", (F.col("lines") - F.col("rejected")).alias("kept"), "rejected"
    )


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements stating the same results over landing tables of the same
# names; tests compare them with the Spark plans above.

_TRIM_SQL = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT_SQL = r"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS {t}) END"
_DEC_SQL = (
    r"CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    r"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"
)


def _t(x: str) -> str:
    return _TRIM_SQL.format(x=x)


def _i(x: str, t: str = "BIGINT") -> str:
    return _INT_SQL.format(x=x, t=t)


def _comma_cte(table: str, nfields: int) -> str:
    fields = ", ".join(f"{_t(f'parts[{i + 1}]')} AS f{i + 1}" for i in range(nfields))
    return f"""
SELECT file, line_no, line, tl,
       CASE WHEN tl = '' THEN 0 ELSE len(parts) END AS n, {fields}
FROM (SELECT file, line_no, line, tl, string_split(regexp_replace(tl, ',+$', ''), ',') AS parts
      FROM (SELECT file, line_no, line, {_t('line')} AS tl FROM {table}))
"""


CLASSIFY_RATING_LINES_SQL = f"""
SELECT file, line_no, line, user_id, movie_id, rating, ts,
       CASE WHEN tl = '' THEN 'blank' WHEN n < 4 THEN 'fields'
            WHEN movie_id IS NULL OR rating IS NULL THEN 'number' END AS reason
FROM (SELECT *, {_i('f1')} AS user_id, {_i('f2')} AS movie_id,
             {_DEC_SQL.format(x='f3')} AS rating, {_i('f4')} AS ts
      FROM ({_comma_cte('rating_lines', 4)}))
"""

PARSE_RATING_LINES_SQL = f"""
SELECT file, line_no, user_id, movie_id, rating, ts
FROM ({CLASSIFY_RATING_LINES_SQL}) WHERE reason IS NULL
"""

_MOVIE_RE = "'(?s)^([^,]*),(.*),([^,]*)$'"

CLASSIFY_MOVIE_LINES_SQL = f"""
SELECT file, line_no, line, movie_id, title, genres,
       CASE WHEN tl = '' THEN 'blank' WHEN NOT shaped THEN 'fields'
            WHEN movie_id IS NULL THEN 'number' END AS reason
FROM (SELECT file, line_no, line, tl, shaped,
             CASE WHEN shaped THEN {_i('raw_id')} END AS movie_id,
             CASE WHEN shaped THEN title END AS title,
             CASE WHEN NOT shaped THEN NULL
                  WHEN gtext = '' THEN ['']
                  WHEN regexp_replace(gtext, '\\|+$', '') = '' THEN []::VARCHAR[]
                  ELSE list_transform(string_split(regexp_replace(gtext, '\\|+$', ''), '|'),
                                      lambda g: {_t("g")}) END AS genres
      FROM (SELECT file, line_no, line, tl, regexp_matches(tl, {_MOVIE_RE}) AS shaped,
                   {_t(f"regexp_extract(tl, {_MOVIE_RE}, 1)")} AS raw_id,
                   {_t(f"regexp_extract(tl, {_MOVIE_RE}, 2)")} AS title,
                   {_t(f"regexp_extract(tl, {_MOVIE_RE}, 3)")} AS gtext
            FROM (SELECT file, line_no, line, {_t('line')} AS tl FROM movie_lines)))
"""

PARSE_MOVIE_LINES_SQL = f"""
SELECT movie_id, title, genres, file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS rn
      FROM ({CLASSIFY_MOVIE_LINES_SQL}) WHERE reason IS NULL)
WHERE rn = 1
"""

CLASSIFY_USER_LINES_SQL = f"""
SELECT file, line_no, line, user_id, gender, age, occupation, zip_code,
       CASE WHEN tl = '' THEN 'blank' WHEN n < 2 THEN 'fields'
            WHEN user_id IS NULL THEN 'number' END AS reason
FROM (SELECT *, {_i('f1')} AS user_id, CASE WHEN n >= 2 THEN f2 END AS gender,
             {_i('f3', 'INTEGER')} AS age, {_i('f4', 'INTEGER')} AS occupation,
             CASE WHEN n >= 5 THEN f5 END AS zip_code
      FROM ({_comma_cte('user_lines', 5)}))
"""

PARSE_USER_LINES_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (ORDER BY file, line_no) AS seq
           FROM ({CLASSIFY_USER_LINES_SQL}) WHERE reason IS NULL)
SELECT user_id,
       arg_max(gender, seq) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_max(age, seq) FILTER (WHERE age IS NOT NULL) AS age,
       arg_max(occupation, seq) FILTER (WHERE occupation IS NOT NULL) AS occupation,
       arg_max(zip_code, seq) FILTER (WHERE zip_code IS NOT NULL) AS zip_code
FROM v GROUP BY user_id
"""

CLASSIFY_REVIEW_LINES_SQL = """
SELECT file, line_no, line,
       nullif(parts[1], '') AS id, nullif(parts[2], '') AS review, nullif(parts[3], '') AS category,
       nullif(parts[4], '') AS aspect, nullif(parts[5], '') AS sentiment,
       CASE WHEN line = '' THEN 'blank' END AS reason
FROM (SELECT file, line_no, line, string_split(line, ';') AS parts FROM review_lines)
"""

PARSE_REVIEW_LINES_SQL = f"""
SELECT file, line_no, id, review, category, aspect, sentiment
FROM ({CLASSIFY_REVIEW_LINES_SQL}) WHERE reason IS NULL
"""

_CLASSIFY_SQL = {
    "rating": CLASSIFY_RATING_LINES_SQL,
    "movie": CLASSIFY_MOVIE_LINES_SQL,
    "user": CLASSIFY_USER_LINES_SQL,
    "review": CLASSIFY_REVIEW_LINES_SQL,
}

REJECTED_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, file, line_no, line, reason FROM ({sql}) WHERE reason IS NOT NULL"
    for src, sql in _CLASSIFY_SQL.items()
)

LANDING_FILE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, file, count(*) AS lines, count(*) - count(reason) AS kept, "
    f"count(reason) AS rejected FROM ({sql}) GROUP BY file"
    for src, sql in _CLASSIFY_SQL.items()
)
