"""Comparison of treated rows with the control rows most like them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treatlift.operators.ranking import global_running


def matched_effect(rows: DataFrame, score: str = "propensity_score") -> DataFrame:
    """One row: conversion of the treated ``rows``, of the controls with the
    closest ``score`` (all that are equally close), and the difference.

    Rows of one score are summed up first. The scores that controls have are
    numbered in order over all tasks, so the neighbours of a treated score are
    found by their numbers, without comparing it with others."""
    treated, control = F.col("treatment_exposed") == 1, F.col("treatment_exposed") == 0
    sums = rows.groupBy(F.col(score).alias("score")).agg(
        F.count_if(treated).alias("n_treated"), F.count_if(control).alias("n_control"),
        F.coalesce(F.sum(F.when(treated, F.col("conversion"))), F.lit(0)).alias("won_treated"),
        F.coalesce(F.sum(F.when(control, F.col("conversion"))), F.lit(0)).alias("won_control"),
    )
    sums = sums.withColumn("of_control", (F.col("n_control") > 0).cast("int"))
    numbered = global_running(sums, [F.asc("score")], ["of_control"])
    found = numbered.where("n_treated > 0").select("score", "n_treated", "won_treated", F.col("cum_of_control").alias("at"))
    for side, step in (("below", 0), ("above", 1)):
        near = numbered.where("of_control = 1").select(
            (F.col("cum_of_control") - step).alias("at"), F.col("score").alias(side),
            F.col("n_control").alias(f"n_{side}"), F.col("won_control").alias(f"won_{side}"),
        )
        found = found.join(near, "at", "left").withColumn(f"gap_{side}", F.abs(F.col("score") - F.col(side)))
    gap = F.least("gap_below", "gap_above")

    def of_nearest(measure: str):
        sides = (F.when(F.col(f"gap_{side}") == gap, F.col(f"{measure}_{side}")).otherwise(0) for side in ("below", "above"))
        return next(sides) + next(sides)

    matched = F.sum(F.col("n_treated") * of_nearest("won") / F.nullif(of_nearest("n"), F.lit(0)))
    compared = found.agg(
        F.sum("n_treated").alias("n_treated"), (F.sum("won_treated") / F.sum("n_treated")).alias("rate_treated"),
        (matched / F.sum("n_treated")).alias("rate_matched"), F.max(gap).alias("max_gap"),
    )
    controls = sums.agg(F.sum("n_control").alias("n_control"), (F.sum("won_control") / F.nullif(F.sum("n_control"), F.lit(0))).alias("rate_control"))
    return compared.crossJoin(controls).select(  # one row each
        F.coalesce("n_treated", F.lit(0)).alias("n_treated"), F.coalesce("n_control", F.lit(0)).alias("n_control"),
        "rate_treated", "rate_matched", (F.col("rate_treated") - F.col("rate_matched")).alias("matched_effect"),
        (F.col("rate_treated") - F.col("rate_control")).alias("naive_effect"), "max_gap",
    )
