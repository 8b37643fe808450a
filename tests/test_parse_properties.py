"""Random landing lines: Spark's parsers agree with a plain-Python statement of the rules.

Lines are generated from characters that stress the rules (separators, signs,
dots, exponents, control characters, letters); they are made up for the test.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinereview.sources import landing

EDGE = "".join(chr(i) for i in range(33))
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def trim(s):
    return s.strip(EDGE)


def as_int(s, bits=64):
    if s is None or not INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_dec(s):
    if s is None or not DEC.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def fields(t):
    parts = t.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return [trim(p) for p in parts]


def rating_rule(line):
    t = trim(line)
    if t == "":
        return ("blank", None)
    f = fields(t)
    if len(f) < 4:
        return ("fields", None)
    movie, rating = as_int(f[1]), as_dec(f[2])
    if movie is None or rating is None:
        return ("number", None)
    return (None, (as_int(f[0]), movie, rating, as_int(f[3])))


def movie_rule(line):
    t = trim(line)
    if t == "":
        return ("blank", None)
    first, last = t.find(","), t.rfind(",")
    if first < 0 or first == last:
        return ("fields", None)
    movie = as_int(trim(t[:first]))
    if movie is None:
        return ("number", None)
    text = trim(t[last + 1:])
    if text == "":
        genres = [""]
    else:
        items = text.split("|")
        while items and items[-1] == "":
            items.pop()
        genres = [trim(g) for g in items]
    return (None, (movie, trim(t[first + 1:last]), genres))


PIECES = st.sampled_from(
    ["1", "42", "007", "-3", "+5", "4.5", ".5", "5.", "1e3", "1e999", "NaN", "x", "m12", ",", ", ", ",,",
     " ", "\t", "\r", "|", "||", " | ", "Drama", "é", "99999999999999999999", ""]
)
LINES = st.lists(st.lists(PIECES, max_size=9).map("".join), min_size=1, max_size=60)


def classified(spark, classify, lines, cols):
    df = spark.createDataFrame([("f.txt", i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
    return {r["line_no"]: (r["reason"], tuple(r[c] for c in cols) if r["reason"] is None else None)
            for r in classify(df).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_rating_lines_follow_the_rules(spark, lines):
    got = classified(spark, landing.classify_rating_lines, lines, ["user_id", "movie_id", "rating", "ts"])
    for i, line in enumerate(lines):
        assert got[i + 1] == rating_rule(line), repr(line)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_movie_lines_follow_the_rules(spark, lines):
    got = classified(spark, landing.classify_movie_lines, lines, ["movie_id", "title", "genres"])
    for i, line in enumerate(lines):
        want = movie_rule(line)
        reason, value = got[i + 1]
        assert reason == want[0], repr(line)
        if value is not None:
            assert (value[0], value[1], list(value[2])) == want[1], repr(line)


def user_rule(line):
    t = trim(line)
    if t == "":
        return ("blank", None)
    f = fields(t)
    if len(f) < 2:
        return ("fields", None)
    uid = as_int(f[0])
    if uid is None:
        return ("number", None)
    age = as_int(f[2], 32) if len(f) > 2 else None
    occupation = as_int(f[3], 32) if len(f) > 3 else None
    return (None, (uid, f[1], age, occupation, f[4] if len(f) >= 5 else None))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_user_lines_follow_the_rules(spark, lines):
    got = classified(spark, landing.classify_user_lines, lines, ["user_id", "gender", "age", "occupation", "zip_code"])
    for i, line in enumerate(lines):
        assert got[i + 1] == user_rule(line), repr(line)
