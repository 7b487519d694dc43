"""Turning uplift into decisions: per-group decision tables, exclusions,
target lists, three-way labels and row selections by score.

Inputs are scored rows: an uplift column, ``expected_profit`` and the row's
own columns. Top-k lists use ``orderBy().limit(k)`` with a fixed small k,
which Spark runs as a per-partition top-k plus one merge of k rows each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treatlift.operators.effects import OUTCOME, TREATMENT, stack_dims, value_shares
from treatlift.operators.ranking import quantile_values, top_fraction

EXCLUDE_BELOW = -0.02
TARGET_QUANTILE = 0.75


def decision_by(df: DataFrame, dim: str, score: str = "u_score", extra: Sequence[str] = ()) -> DataFrame:
    """Per non-null value of ``dim``: mean uplift, mean expected profit, mean
    cost, optional means of ``extra`` columns and the number of rows with a
    known user; most profitable first."""
    aggs = [
        F.avg(score).alias("avg_uplift"),
        F.avg("expected_profit").alias("avg_profit"),
        F.avg("spend_usd").alias("avg_cost"),
    ]
    aggs += [F.avg(c).alias(f"avg_{c}") for c in extra]
    aggs.append(F.count("user_id").alias("n_users"))
    return (
        df.filter(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(*aggs)
        .orderBy(F.col("avg_profit").desc_nulls_last(), F.col(dim))
    )


def exclusions(df: DataFrame, by: Sequence[str] = ("segment", "channel")) -> DataFrame:
    """Rows with negative expected profit counted per group, largest first."""
    present = F.col("expected_profit") < 0
    for c in by:
        present = present & F.col(c).isNotNull()
    return (
        df.filter(present)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), *by)
    )


def upper_quantile(df: DataFrame, score: str, q: float = TARGET_QUANTILE) -> float | None:
    """Exact q-quantile of the non-null score (one scalar)."""
    return quantile_values(df, score, [q])[0]


def decide(df: DataFrame, score: str, q_value: float | None) -> DataFrame:
    """Three-way label: 'exclude' below the harm threshold, 'target' when
    profitable and above the score's upper quantile, else 'do_not_target'."""
    above = F.col(score) > F.lit(q_value) if q_value is not None else F.lit(False)
    label = (
        F.when(F.col(score) < EXCLUDE_BELOW, F.lit("exclude"))
        .when((F.col("expected_profit") > 0) & above, F.lit("target"))
        .otherwise(F.lit("do_not_target"))
    )
    return df.withColumn("decision", label)


def target_candidates(df: DataFrame, score: str, q_value: float | None, k: int = 100, key: str = "exposure_id") -> DataFrame:
    """The ``k`` most profitable rows with profit > 0 and score above the
    upper quantile, ties by key, numbered ``k`` from 1."""
    if q_value is None:
        return df.limit(0).select(key, F.lit(0).alias("k"), F.col(score).alias("u_score"), "expected_profit")
    order = [F.col("expected_profit").desc(), F.col(key).asc()]
    top = (
        df.filter((F.col("expected_profit") > 0) & (F.col(score) > F.lit(q_value)))
        .orderBy(*order)
        .limit(k)
    )
    # The window numbers at most k rows.
    return top.select(
        key,
        F.row_number().over(Window.orderBy(*order)).alias("k"),
        F.col(score).alias("u_score"),
        "expected_profit",
    ).orderBy("k")


def label_counts(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("decision")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("expected_profit").alias("avg_profit"))
        .orderBy("decision")
    )


def priorities(df: DataFrame, dims: Sequence[str] = ("segment", "channel")) -> DataFrame:
    """Per dimension value: mean expected profit, 'prioritise' when positive
    else 'avoid', and rank by profit within the dimension."""
    means = stack_dims(df, dims, "expected_profit").groupBy("dim", "dim_value").agg(
        F.avg("expected_profit").alias("avg_profit")
    )
    # Ranked over the aggregated (dim, value) rows only.
    w = Window.partitionBy("dim").orderBy(F.col("avg_profit").desc_nulls_last(), F.col("dim_value"))
    return means.select(
        "dim",
        "dim_value",
        "avg_profit",
        F.when(F.col("avg_profit") > 0, F.lit("prioritise")).otherwise(F.lit("avoid")).alias("action"),
        F.row_number().over(w).alias("rank"),
    ).orderBy("dim", "rank")


def mean_score_by_dims(df: DataFrame, dims: Sequence[str], score: str) -> DataFrame:
    """Mean non-null score per (dim, value), lowest first within each dim."""
    return (
        stack_dims(df, dims, score)
        .groupBy("dim", "dim_value")
        .agg(F.avg(score).alias("avg_uplift"))
        .orderBy("dim", F.col("avg_uplift").asc_nulls_last(), "dim_value")
    )


def above(df: DataFrame, score: str, threshold: float, key: str = "exposure_id") -> DataFrame:
    """Rows with score strictly above ``threshold``, highest first."""
    return df.filter(F.col(score) > threshold).orderBy(F.col(score).desc(), F.col(key))


def below(df: DataFrame, score: str, threshold: float) -> DataFrame:
    """Rows with score strictly below ``threshold``."""
    return df.filter(F.col(score) < threshold)


def future_targets(
    df: DataFrame, first: str, second: str, threshold: float = 0.1, k: int = 20, key: str = "exposure_id",
    t: str = TREATMENT, y: str = OUTCOME,
) -> DataFrame:
    """Untreated non-converters with both scores above ``threshold``; the
    ``k`` best by the first score, ties by key."""
    order = [F.col(first).desc(), F.col(key).asc()]
    top = (
        df.filter((F.col(t) == 0) & (F.col(y) == 0) & (F.col(first) > threshold) & (F.col(second) > threshold))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        key, F.row_number().over(Window.orderBy(*order)).alias("k"), first, second
    ).orderBy("k")


def consensus(
    df: DataFrame, first: str, second: str, fraction: float = 0.1, key: str = "exposure_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Rows in the top ``fraction`` by each of two scores separately (ties by
    key), with both scores and the ``keep`` columns."""
    cols = [key, first, second, *keep]
    base = df.select(*cols)
    top_a = top_fraction(base, first, key, fraction).select(key, *[c for c in cols if c != key])
    top_b = top_fraction(base.select(key, second), second, key, fraction).select(key)
    return top_a.join(top_b, key, "left_semi")


def example_rows(
    df: DataFrame, score: str, threshold: float, columns: Sequence[str], key: str = "exposure_id",
    t: str = TREATMENT, y: str = OUTCOME,
) -> DataFrame:
    """First row (lowest key) above ``threshold`` among untreated
    non-converters and among treated converters; a profile without a match
    gives no row. ``min_by`` aggregates partially, so a large profile never
    reaches one task whole."""
    profile = (
        F.when((F.col(t) == 0) & (F.col(y) == 0), F.lit("untreated_nonconverter"))
        .when((F.col(t) == 1) & (F.col(y) == 1), F.lit("treated_converter"))
    )
    picked = (
        df.filter(F.col(score) > threshold)
        .withColumn("profile", profile)
        .filter(F.col("profile").isNotNull())
        .groupBy("profile")
        .agg(F.min_by(F.struct(key, *columns, score), F.col(key)).alias("r"))
    )
    return picked.select("profile", "r.*").orderBy("profile")


def shares(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    return value_shares(df, dims).orderBy("dim", F.col("share").desc(), "dim_value")
