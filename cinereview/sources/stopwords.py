"""The stop-word list: distinct entries and whether each can ever remove a token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinereview.functions.text import TOKEN_SEPARATORS

# Regex character class matching any token separator.
_SEPARATOR_CLASS = "[" + TOKEN_SEPARATORS + "]"


def can_match(col: str = "stopword"):
    """True when the entry is non-empty, holds no token separator and is its own lower case.

    Only such entries can equal a token taken from lower-cased text.
    """
    c = F.col(col)
    return (F.length(c) > 0) & ~c.rlike(_SEPARATOR_CLASS) & (F.lower(c) == c)


def effective_stopwords(stopwords: DataFrame) -> DataFrame:
    """One row per distinct stop-word value (byte-exact) with its ``can_match`` flag.

    Repeated lines collapse; values are not trimmed, case-folded or normalised,
    so entries with spaces, upper case or edge blanks are flagged unusable.
    """
    return (
        stopwords.select("stopword")
        .where(F.col("stopword").isNotNull())
        .distinct()
        .select("stopword", can_match("stopword").alias("can_match"))
    )


EFFECTIVE_STOPWORDS_SQL = r"""
SELECT stopword,
       (length(stopword) > 0
        AND NOT regexp_matches(stopword, '[ ",()*]')
        AND lower(stopword) = stopword) AS can_match
FROM (SELECT DISTINCT stopword FROM stopwords WHERE stopword IS NOT NULL)
"""
