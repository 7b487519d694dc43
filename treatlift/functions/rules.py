"""Validation rules of an exposure record, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_binary(c: str) -> Column:
    """True when the column is 0 or 1 (false for null and other values)."""
    return F.coalesce(F.col(c).isin(0, 1), F.lit(False))


def not_negative_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) >= 0)


def exposure_is_valid() -> Column:
    """An exposure is usable when treatment and outcome are 0/1 and the prior
    activity covariates are null or not negative."""
    return (
        valid_binary("treatment_exposed")
        & valid_binary("conversion")
        & not_negative_or_null("prior_visits_30d")
        & not_negative_or_null("prior_spend_180d")
    )


# Rejection reasons, checked in this order; the first failing one is reported.
REJECT_REASONS = ("bad_treatment", "bad_outcome", "bad_covariate")


def first_failed_rule() -> Column:
    """Name of the first failing rule, or null for a valid record."""
    return (
        F.when(~valid_binary("treatment_exposed"), F.lit("bad_treatment"))
        .when(~valid_binary("conversion"), F.lit("bad_outcome"))
        .when(
            ~(not_negative_or_null("prior_visits_30d") & not_negative_or_null("prior_spend_180d")),
            F.lit("bad_covariate"),
        )
    )
