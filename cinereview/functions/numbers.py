"""Strict text-to-number parsing that never fails a job.

Casting is guarded by a pattern, so '34.0' is not an integer, 'NaN' and
'Infinity' are not decimal numbers, and values outside the target type give
null rather than an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_long(col: Column | str) -> Column:
    """The text as a 64-bit integer, or null when it is not one or overflows."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(col: Column | str) -> Column:
    """The text as a 32-bit integer, or null when it is not one or overflows."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_double(col: Column | str) -> Column:
    """The text as a finite double, or null when it is not a decimal number."""
    c = _col(col)
    d = c.try_cast("double")
    return F.when(
        c.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))),
        d,
    )
