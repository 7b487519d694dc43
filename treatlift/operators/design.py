"""Encoding model inputs: numeric covariates followed by 0/1 indicators of
category levels, the first level of each column in code-point order being
the baseline (no indicator).

The levels are learnt once with one aggregate over the distinct (column,
level) pairs; that list is small (categories, not rows) and becomes the
fitted encoder. Encoding is a projection of ``coalesce(col = level, false)``
expressions, so a null or unseen level gives all zeros, the baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treatlift.operators.effects import stack_dims

NUMERIC_INPUTS = ("prior_visits_30d", "prior_spend_180d")
CATEGORICAL_INPUTS = ("country", "device", "channel", "segment")


@dataclass(frozen=True)
class Design:
    """Fitted encoder: numeric columns, then per categorical column its
    sorted levels (the first is the baseline)."""

    numeric: tuple[str, ...]
    levels: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def indicators(self) -> list[tuple[str, str, str]]:
        """(column, level, feature name) of every non-baseline level."""
        out = []
        for col, lv in self.levels.items():
            for level in lv[1:]:
                out.append((col, level, f"{col}_{level}"))
        return out

    @property
    def feature_names(self) -> list[str]:
        return [*self.numeric, *[name for _, _, name in self.indicators]]

    def columns(self, overrides: dict[str, Column] | None = None) -> list[Column]:
        """The encoded feature columns, in feature order; ``overrides`` replaces
        a numeric input by another expression (an intervention)."""
        overrides = overrides or {}
        cols = [overrides.get(c, F.col(c)).cast("double").alias(c) for c in self.numeric]
        for col, level, name in self.indicators:
            cols.append(F.coalesce(F.col(col) == F.lit(level), F.lit(False)).cast("double").alias(name))
        return cols

    def encode(self, df: DataFrame, keep: Sequence[str] = (), overrides: dict[str, Column] | None = None) -> DataFrame:
        return df.select(*keep, *self.columns(overrides))

    def assemble(self, df: DataFrame, keep: Sequence[str] = (), out: str = "features",
                 overrides: dict[str, Column] | None = None) -> DataFrame:
        """``keep`` columns plus one vector column ``out`` of the features."""
        encoded = self.encode(df, keep, overrides)
        names = self.feature_names
        va = VectorAssembler(inputCols=names, outputCol=out, handleInvalid="error")
        return va.transform(encoded).select(*keep, out)

    def level_table(self, spark) -> DataFrame:
        rows = []
        for col, lv in self.levels.items():
            for i, level in enumerate(lv):
                rows.append((col, level, f"{col}_{level}", i == 0))
        return spark.createDataFrame(rows, "column_name string, level string, feature string, is_baseline boolean")


def fit_design(df: DataFrame, numeric: Sequence[str] = NUMERIC_INPUTS,
               categorical: Sequence[str] = CATEGORICAL_INPUTS) -> Design:
    """Learn the category levels of ``df`` (non-null values only)."""
    distinct = stack_dims(df, categorical).distinct().collect()
    levels = {c: [] for c in categorical}
    for r in distinct:
        levels[r["dim"]].append(r["dim_value"])
    # Code-point order, as Spark orders strings (byte order of UTF-8).
    return Design(tuple(numeric), {c: tuple(sorted(v, key=lambda s: s.encode("utf-8"))) for c, v in levels.items()})


def complete_inputs(df: DataFrame, numeric: Sequence[str] = NUMERIC_INPUTS) -> DataFrame:
    """Rows usable by the models: every numeric input non-null."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)
