"""Label expressions: age bands, gender normalisation and the known review labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-inclusive age-band bounds: <= 18, <= 35, <= 50, then above.
AGE_BAND_BOUNDS = (18, 35, 50)
AGE_BAND_LABELS = ("0-18", "18-35", "35-50", "50+")

# The annotation scheme's labels: categories are attributes judged, aspects are
# the things judged, sentiments the polarity. Matching is case-sensitive.
KNOWN_CATEGORIES = (
    "GENERAL",
    "COMFORT",
    "CLEANLINESS",
    "QUALITY",
    "DESIGN&FEATURES",
    "PRICES",
    "MISCELLANEOUS",
    "STYLE&OPTIONS",
)
KNOWN_ASPECTS = (
    "HOTEL",
    "SERVICE",
    "ROOMS",
    "ROOM_AMENITIES",
    "LOCATION",
    "FOOD&DRINKS",
    "FACILITIES",
)
KNOWN_SENTIMENTS = ("positive", "negative", "neutral")


def age_band(age: Column | str, unknown: str | None = None) -> Column:
    """Upper-inclusive band label: 35 falls in '18-35', 50 in '35-50'.

    Null age gives ``unknown`` (null by default). Bucketizer is lower-inclusive,
    so the bands are written as a chain of comparisons instead.
    """
    a = F.col(age) if isinstance(age, str) else age
    lo, mid, hi = AGE_BAND_BOUNDS
    banded = (
        F.when(a <= lo, AGE_BAND_LABELS[0])
        .when(a <= mid, AGE_BAND_LABELS[1])
        .when(a <= hi, AGE_BAND_LABELS[2])
        .when(a.isNotNull(), AGE_BAND_LABELS[3])
    )
    return banded if unknown is None else F.coalesce(banded, F.lit(unknown))


def gender_norm(gender: Column | str) -> Column:
    """'M' or 'F' when the gender equals it ignoring case, else null."""
    g = F.upper(F.col(gender) if isinstance(gender, str) else gender)
    return F.when(g.isin("M", "F"), g)
