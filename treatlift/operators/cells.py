"""Model-free uplift: treated-minus-control conversion within cells of
categorical columns, joined back to each row, and the expected value of
treating a row.

The cell table is an aggregate over a few low-cardinality columns. It is
computed first and counted: up to ``MAX_CELLS`` cells are broadcast, so that
the rows they are joined to stay where they are; a larger table is joined by a
plain equi-join. The revenue of a conversion is a single number and enters the
plan as a constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treatlift.operators.effects import OUTCOME, TREATMENT, arm_measures

UPLIFT_CELL = ("channel", "device")
SEGMENT_CELL = ("segment", "device")
MAX_CELLS = 10_000


def broadcast_if_small(df: DataFrame, most: int = MAX_CELLS) -> DataFrame:
    """``df`` as local rows to broadcast if it has at most ``most`` rows, else
    as it is."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def cell_effects(df: DataFrame, cell: Sequence[str], t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    """One row per cell with every cell column non-null: arm sizes, arm rates
    and ``uplift`` (null when an arm is empty)."""
    present = F.lit(True)
    for c in cell:
        present = present & F.col(c).isNotNull()
    return (
        df.filter(present)
        .groupBy(*cell)
        .agg(*arm_measures(t, y))
        .withColumnRenamed("effect", "uplift")
    )


def with_cell_score(df: DataFrame, cells: DataFrame, cell: Sequence[str], name: str) -> DataFrame:
    """Attach the cell uplift of each row as column ``name`` (null when the
    row's cell is missing or has a null column)."""
    scores = broadcast_if_small(cells.select(*cell, F.col("uplift").alias(name)))
    return df.join(scores, list(cell), "left")


def score_quantile(cells: DataFrame, q: float) -> float | None:
    """Exact q-quantile of the cell score over all rows that have one, from
    the cells alone: all rows of a cell share its score. None without rows."""
    sizes = cells.filter(F.col("uplift").isNotNull()).groupBy("uplift").agg(
        F.sum(F.col("n_control") + F.col("n_treated")).alias("n")
    )
    steps = sizes.orderBy("uplift").collect()  # one row per distinct cell score
    total = sum(row["n"] for row in steps)
    if not total:
        return None

    def at(position: int) -> float:
        for row in steps:
            position -= row["n"]
            if position < 0:
                return row["uplift"]
        return steps[-1]["uplift"]

    place = q * (total - 1)
    low = int(place)
    return at(low) + (place - low) * (at(low + 1) - at(low))


def revenue_per_conversion(df: DataFrame, y: str = OUTCOME, revenue: str = "revenue_usd") -> float | None:
    """Mean revenue of converting rows (null revenue skipped)."""
    return df.agg(F.avg(F.when(F.col(y) == 1, F.col(revenue)))).first()[0]


def scalar_rates(df: DataFrame, t: str = TREATMENT, y: str = OUTCOME) -> DataFrame:
    """One row: row count, control conversion rate, revenue per conversion."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(F.col(t) == 0, F.col(y))).alias("control_rate"),
        F.avg(F.when(F.col(y) == 1, F.col("revenue_usd"))).alias("revenue_per_conversion"),
    )


def with_expected_profit(df: DataFrame, score: str, revenue_per_conv: float | None, cost: str = "spend_usd") -> DataFrame:
    """expected_revenue = score * R and expected_profit = score * R - cost,
    R the revenue per conversion; null when the score or R is null."""
    return df.withColumn("expected_revenue", F.col(score) * F.lit(revenue_per_conv).cast("double")).withColumn(
        "expected_profit", F.col("expected_revenue") - F.col(cost)
    )


def scored_by_cells(ce: DataFrame) -> DataFrame:
    """Current exposures with both cell scores and the expected value of the
    channel-device score: ``u_score``, ``s_score``, ``expected_revenue``,
    ``expected_profit``."""
    u_cells = cell_effects(ce, UPLIFT_CELL)
    s_cells = cell_effects(ce, SEGMENT_CELL)
    scored = with_cell_score(ce, u_cells, UPLIFT_CELL, "u_score")
    scored = with_cell_score(scored, s_cells, SEGMENT_CELL, "s_score")
    return with_expected_profit(scored, "u_score", revenue_per_conversion(ce))
