"""Column expressions that normalise dirty text and time values.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_lower(c) -> Column:
    """Trim spaces and lower-case; an empty result becomes null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t != "", t)


def clean_upper(c) -> Column:
    """Trim spaces and upper-case; an empty result becomes null."""
    t = F.upper(F.trim(_col(c)))
    return F.when(t != "", t)


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


# How each grouping dimension of an exposure is normalised: country and
# campaign codes are upper-case, the other categories lower-case.
DIMENSION_CASE = {
    "campaign_id": clean_upper,
    "country": clean_upper,
    "segment": clean_lower,
    "device": clean_lower,
    "channel": clean_lower,
}
