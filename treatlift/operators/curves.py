"""Ranking checks of an uplift score: uplift curve and Qini curve.

Rows with a non-null score are taken in descending score order (ties by the
row key), and cumulative arm counts and conversions are computed with the
two-level running sum of :mod:`treatlift.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treatlift.operators.effects import OUTCOME, TREATMENT
from treatlift.operators.ranking import global_running


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den)


def _ranked_arms(df: DataFrame, score: str, key: str, t: str, y: str, n_parts: int | None) -> DataFrame:
    rows = df.filter(F.col(score).isNotNull()).select(
        key,
        score,
        F.col(t).alias("treated"),
        (F.lit(1) - F.col(t)).alias("control"),
        (F.col(t) * F.col(y)).alias("conv_treated"),
        ((F.lit(1) - F.col(t)) * F.col(y)).alias("conv_control"),
    )
    return global_running(
        rows,
        [F.col(score).desc(), F.col(key).asc()],
        ["treated", "control", "conv_treated", "conv_control"],
        n_parts=n_parts,
    )


def uplift_curve(
    df: DataFrame, score: str, key: str = "exposure_id", t: str = TREATMENT, y: str = OUTCOME, n_parts: int | None = None
) -> DataFrame:
    """One row per ranked row: position ``k``, ``percentile = k/n``,
    cumulative arm sizes and conversions, cumulative arm rates (null while an
    arm is unseen) and their difference ``uplift``."""
    r = _ranked_arms(df, score, key, t, y, n_parts)
    rate_t = _ratio(F.col("cum_conv_treated"), F.col("cum_treated"))
    rate_c = _ratio(F.col("cum_conv_control"), F.col("cum_control"))
    return r.select(
        key,
        "k",
        (F.col("k") / F.col("n_total")).alias("percentile"),
        "cum_treated",
        "cum_control",
        "cum_conv_treated",
        "cum_conv_control",
        rate_t.alias("rate_treated"),
        rate_c.alias("rate_control"),
        (rate_t - rate_c).alias("uplift"),
    )


def qini_curve(
    df: DataFrame, score: str, key: str = "exposure_id", t: str = TREATMENT, y: str = OUTCOME, n_parts: int | None = None
) -> DataFrame:
    """Qini variant that charges treated rows the overall control rate ``p0``
    of the ranked rows: ``qini = cum_conv_treated - cum_treated * p0``."""
    r = _ranked_arms(df, score, key, t, y, n_parts)
    p0 = _ratio(F.col("tot_conv_control"), F.col("tot_control"))
    expected = F.col("cum_treated") * p0
    return r.select(
        key,
        "k",
        (F.col("k") / F.col("n_total")).alias("percentile"),
        "cum_treated",
        "cum_conv_treated",
        expected.alias("expected_conv_if_control"),
        (F.col("cum_conv_treated") - expected).alias("qini"),
    )
