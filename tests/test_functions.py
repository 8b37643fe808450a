"""Column expressions on small hand-built rows, odd values included (all made up for the tests)."""

from pyspark.sql import functions as F

from cinereview.functions import (
    age_band,
    format_2dp,
    gender_norm,
    lower_tokens,
    parse_double,
    parse_int,
    parse_long,
    trim_edges,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_format_2dp_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(74.5 / 20,), (75.5 / 20,), (4.125,), (None,), (1234.5,), (0.005,)], "x double")
    got = [r[0] for r in df.select(format_2dp("x")).collect()]
    assert got == ["3.73", "3.77", "4.12", "N/A", "1234.50", "0.01"]


def test_trim_edges_strips_control_characters_but_keeps_inner_ones(spark):
    df = one_col(spark, ["\t a b \r", "\x01x\x1f", "", None, "  "])
    got = [r[0] for r in df.select(trim_edges("x")).collect()]
    assert got == ["a b", "x", "", None, ""]


def test_tokens_split_on_the_six_separators_only(spark):
    df = one_col(spark, ['Phòng ĐẸP, và (rất) sạch', '"phòng" cũ. ok!\tx', "giá*giá", "", None, ",,,"])
    got = [r[0] for r in df.select(lower_tokens("x")).collect()]
    assert got == [
        ["phòng", "đẹp", "và", "rất", "sạch"],
        ["phòng", "cũ.", "ok!\tx"],
        ["giá", "giá"],
        [],
        None,
        [],
    ]


def test_numbers_are_strict(spark):
    df = one_col(spark, ["12", "+7", "-3", "007", "34.0", "m123", "", None, "99999999999999999999", " 5"])
    got = [tuple(r) for r in df.select(parse_long("x"), parse_int("x")).collect()]
    assert got == [
        (12, 12), (7, 7), (-3, -3), (7, 7), (None, None), (None, None), (None, None),
        (None, None), (None, None), (None, None),
    ]
    dec = one_col(spark, ["4.5", ".5", "5.", "1e3", "NaN", "Infinity", "high", "1e999", "-0.0", "4,5"])
    got = [r[0] for r in dec.select(parse_double("x")).collect()]
    assert got == [4.5, 0.5, 5.0, 1000.0, None, None, None, None, -0.0, None]


def test_age_bands_are_upper_inclusive(spark):
    df = spark.createDataFrame([(a,) for a in [-1, 0, 18, 19, 35, 36, 50, 51, 99, None]], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["0-18", "0-18", "0-18", "18-35", "18-35", "35-50", "35-50", "50+", "50+", None]
    got = [r[0] for r in df.select(age_band("age", unknown="unknown")).collect()]
    assert got[-1] == "unknown"


def test_gender_norm(spark):
    df = one_col(spark, ["M", "m", "f", "F", "X", "", None, "male"])
    got = [r[0] for r in df.select(gender_norm("x")).collect()]
    assert got == ["M", "M", "F", "F", None, None, None, None]


def test_no_python_udf_in_plans(spark):
    df = one_col(spark, ["a, b"]).select(F.explode(lower_tokens("x")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
