"""Arm comparisons: balance tables, conversion rates, and treated-minus-control
effects overall and per value of one or many grouping dimensions.

All of these are single-pass hash aggregates. Several dimensions are reported
from one scan by stacking ``(dim, dim_value)`` pairs (``stack`` becomes a
``Generate`` inside the same codegen stage as the partial aggregate, so the
stacked rows never reach the shuffle, only one partial row per group and
task does). Null or blank dimension values form no group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treatlift.functions.stats import Z_975

TREATMENT = "treatment_exposed"
OUTCOME = "conversion"


def stack_dims(df: DataFrame, dims: Sequence[str], *keep: str | Column) -> DataFrame:
    """Long form: one row per input row and dimension with a non-null value,
    columns ``dim``, ``dim_value`` and ``keep``."""
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in dims)
    stacked = df.select(F.expr(f"stack({len(dims)}, {pairs}) AS (dim, dim_value)"), *keep)
    return stacked.filter(F.col("dim_value").isNotNull())


def arm_measures(t: str = TREATMENT, y: str = OUTCOME) -> list[Column]:
    """Per-arm sizes and outcome rates, plus their difference; an empty arm
    gives a null rate and a null effect."""
    rate_c = F.avg(F.when(F.col(t) == 0, F.col(y)))
    rate_t = F.avg(F.when(F.col(t) == 1, F.col(y)))
    return [
        F.count(F.when(F.col(t) == 0, 1)).alias("n_control"),
        F.count(F.when(F.col(t) == 1, 1)).alias("n_treated"),
        rate_c.alias("rate_control"),
        rate_t.alias("rate_treated"),
        (rate_t - rate_c).alias("effect"),
    ]


def means_by(df: DataFrame, by: str, measures: dict[str, str], count_as: str | None = "n_rows") -> DataFrame:
    """Mean of each column of ``measures`` (output name -> column) per value of
    ``by``, optionally with the row count; ordered by ``by``."""
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    aggs += [F.avg(c).alias(name) for name, c in measures.items()]
    return df.groupBy(by).agg(*aggs).orderBy(by)


def conversion_by_arm(df: DataFrame, t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    return (
        df.groupBy(t)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col(y).cast("long")).alias("conversions"),
            F.avg(y).alias("conversion_rate"),
        )
        .orderBy(t)
    )


def naive_ate(df: DataFrame, t: str = TREATMENT, y: str = OUTCOME, digits: int = 3) -> DataFrame:
    """One row: both arm rates, their difference and the difference rounded
    half away from zero."""
    rate_t = F.avg(F.when(F.col(t) == 1, F.col(y)))
    rate_c = F.avg(F.when(F.col(t) == 0, F.col(y)))
    out = df.agg(rate_t.alias("rate_treated"), rate_c.alias("rate_control"))
    ate = F.col("rate_treated") - F.col("rate_control")
    return out.select(
        "rate_treated", "rate_control", ate.alias("ate"), F.round(ate, digits).alias("ate_rounded")
    )


def rate_by_dims_and_arm(df: DataFrame, dims: Sequence[str], t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    """Long form: n_rows and conversion_rate per (dim, dim_value, arm)."""
    return (
        stack_dims(df, dims, t, y)
        .groupBy("dim", "dim_value", t)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("conversion_rate"))
        .orderBy("dim", "dim_value", t)
    )


def rate_pivot(df: DataFrame, dim: str, t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    """One row per non-null value of ``dim``, one rate column per arm."""
    return (
        df.filter(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(
            F.avg(F.when(F.col(t) == 0, F.col(y))).alias("rate_control"),
            F.avg(F.when(F.col(t) == 1, F.col(y))).alias("rate_treated"),
        )
        .orderBy(dim)
    )


def effect_by(df: DataFrame, dim: str, t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    """Effect per non-null value of one dimension, largest first (nulls last,
    ties by value)."""
    rate_c = F.avg(F.when(F.col(t) == 0, F.col(y)))
    rate_t = F.avg(F.when(F.col(t) == 1, F.col(y)))
    return (
        df.filter(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(rate_c.alias("rate_control"), rate_t.alias("rate_treated"))
        .withColumn("effect", F.col("rate_treated") - F.col("rate_control"))
        .orderBy(F.col("effect").desc_nulls_last(), F.col(dim))
    )


def effect_by_dims(df: DataFrame, dims: Sequence[str], t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    """Arm sizes, arm rates and effect per (dim, dim_value), all dimensions in
    one scan."""
    return (
        stack_dims(df, dims, t, y)
        .groupBy("dim", "dim_value")
        .agg(*arm_measures(t, y))
        .orderBy("dim", "dim_value")
    )


def treatment_rate_by_dims(df: DataFrame, dims: Sequence[str], t: str = TREATMENT) -> DataFrame:
    return (
        stack_dims(df, dims, t)
        .groupBy("dim", "dim_value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(t).alias("treatment_rate"))
        .orderBy("dim", "dim_value")
    )


def value_shares(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Count and share of each non-null value per dimension; the denominator is
    the number of rows where that dimension is non-null."""
    counts = stack_dims(df, dims).groupBy("dim", "dim_value").agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the already aggregated (dim, value) rows only.
    total = F.sum("n_rows").over(Window.partitionBy("dim"))
    return counts.withColumn("share", F.col("n_rows") / total)


def difference_with_interval(arms: DataFrame, treated: str, control: str) -> DataFrame:
    """Add ``effect``, the conversion rate ``treated`` minus ``control``, and its
    95 % confidence interval ``ci_low`` to ``ci_high``, from the arm sizes
    ``n_treated`` and ``n_control``; null if an arm is empty."""
    def variance(rate: str, n: str) -> Column:
        return F.col(rate) * (1 - F.col(rate)) / F.when(F.col(n) > 0, F.col(n))

    reach = Z_975 * F.sqrt(variance(treated, "n_treated") + variance(control, "n_control"))
    effect = F.col(treated) - F.col(control)
    return arms.withColumns({"effect": effect, "ci_low": effect - reach, "ci_high": effect + reach})


def effect_by_earlier_contacts(rows: DataFrame, days: int = 30, most: int = 5) -> DataFrame:
    """Effect by how often the user had been treated in the ``days`` before, from
    0 to ``most`` or more. ``rows`` have a ``user_id`` each. A user's rows are
    sorted once, and the window moves along them."""
    micros = F.unix_micros("event_time")
    recent = Window.partitionBy("user_id").orderBy(micros).rangeBetween(-days * 86_400_000_000, -1)
    earlier = F.least(F.coalesce(F.sum(TREATMENT).over(recent), F.lit(0)), F.lit(most)).cast("int")
    treated, control = F.col(TREATMENT) == 1, F.col(TREATMENT) == 0
    arms = rows.select(earlier.alias("earlier_contacts"), TREATMENT, OUTCOME).groupBy("earlier_contacts").agg(
        F.count_if(treated).alias("n_treated"), F.count_if(control).alias("n_control"),
        F.avg(F.when(treated, F.col(OUTCOME))).alias("rate_treated"), F.avg(F.when(control, F.col(OUTCOME))).alias("rate_control"),
    )
    steps = rows.sparkSession.range(most + 1).select(F.col("id").cast("int").alias("earlier_contacts"))
    found = steps.join(arms, "earlier_contacts", "left").fillna(0, ["n_treated", "n_control"])
    return difference_with_interval(found, "rate_treated", "rate_control").orderBy("earlier_contacts")
