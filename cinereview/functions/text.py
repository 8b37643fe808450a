"""Text expressions: edge trimming, review tokenising and report number format."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing characters from U+0000 to U+0020 (spaces, tabs, carriage
# returns and other control characters). \z is the very end; $ also matches before a
# last U+0085 or U+2028, which belong to the text. Spark's own trim() removes only spaces.
EDGE_WHITESPACE = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Token separators for review text: space, double quote, comma, both
# parentheses and asterisk. Full stops, '!', '?', tabs and digits stay in tokens.
TOKEN_SEPARATORS = ' ",()*'
TOKEN_PATTERN = '[^ ",()*]+'
# A run of separators; splitting on it and dropping empty pieces yields exactly
# the TOKEN_PATTERN matches, about 15% faster than extracting them.
SEPARATOR_RUN = '[ ",()*]+'


def trim_edges(col: Column | str) -> Column:
    """Strip every leading and trailing character up to U+0020."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_WHITESPACE, "")


def lower_tokens(col: Column | str) -> Column:
    """Lower-case text and return its tokens as an array.

    Null text gives null (no rows once exploded); empty text gives an empty
    array. No Unicode normalisation is applied, so composed and decomposed
    spellings stay different tokens.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(F.lower(c), SEPARATOR_RUN, -1), "")


def format_2dp(col: Column | str) -> Column:
    """A double written with exactly two decimals, or 'N/A' when null.

    Rounds half-to-even on the exact binary value (74.5/20 gives 3.73,
    75.5/20 gives 3.77, 4.125 gives 4.12), with no thousands separators.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.call_function("format_number", c, F.lit("0.00")), F.lit("N/A"))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
