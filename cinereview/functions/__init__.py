"""Column expressions shared by the jobs: trimming, strict number parsing,
tokenising, label normalisation and two-decimal report formatting."""

from cinereview.functions.text import (
    EDGE_WHITESPACE,
    TOKEN_PATTERN,
    TOKEN_SEPARATORS,
    format_2dp,
    lower_tokens,
    trim_edges,
)
from cinereview.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_double,
    parse_int,
    parse_long,
)
from cinereview.functions.labels import (
    AGE_BAND_BOUNDS,
    KNOWN_ASPECTS,
    KNOWN_CATEGORIES,
    KNOWN_SENTIMENTS,
    age_band,
    gender_norm,
)

__all__ = [
    "EDGE_WHITESPACE",
    "TOKEN_PATTERN",
    "TOKEN_SEPARATORS",
    "format_2dp",
    "lower_tokens",
    "trim_edges",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "parse_double",
    "parse_int",
    "parse_long",
    "AGE_BAND_BOUNDS",
    "KNOWN_ASPECTS",
    "KNOWN_CATEGORIES",
    "KNOWN_SENTIMENTS",
    "age_band",
    "gender_norm",
]
