"""Logistic models of treatment and outcome.

* Propensity: P(treated | X), L2-penalised logistic regression whose
  objective is ``0.5*|w|^2 + sum of log losses`` with a free intercept
  (MLlib's objective divided by n, hence ``regParam = 1/n``).
* Adjusted logit: unpenalised maximum likelihood of conversion on an
  intercept, treatment and X, fitted by iteratively reweighted least squares
  (one distributed aggregate per iteration), with Wald inference.

Both are fitted with MLlib on an assembled vector column; scoring uses the
fitted coefficients as a plain Catalyst expression (a sigmoid of a linear
combination), so it stays in whole-stage code generation and needs no
vector column at all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treatlift.functions.stats import Z_975, chi2_upper_tail, normal_two_sided_p
from treatlift.operators.design import Design

LEAST_EIGENVALUE = 1e-9


class RankDeficientDesign(ValueError):
    """The design matrix does not have full column rank."""


@dataclass(frozen=True)
class LinearLogit:
    """Intercept and coefficients of a logistic model over named inputs."""

    intercept: float
    names: tuple[str, ...]
    coefs: tuple[float, ...]


def fit_propensity(rows: DataFrame, design: Design, t: str = "treatment_exposed", c: float = 1.0,
                   max_iter: int = 1000, tol: float = 1e-10) -> LinearLogit:
    """L2 logistic regression of ``t`` on the design (inverse strength ``c``)."""
    n = rows.count()
    data = design.assemble(rows, keep=[t]).withColumn("label", F.col(t).cast("double"))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )
    m = lr.fit(data)
    return LinearLogit(float(m.intercept), tuple(design.feature_names), tuple(float(v) for v in m.coefficients))


def score(df: DataFrame, model: LinearLogit, design: Design, out: str,
          overrides: dict[str, Column] | None = None) -> DataFrame:
    """Add the model's probability as ``out``."""
    return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(model, design, overrides or {}))))


def _linear(model: LinearLogit, design: Design, overrides: dict[str, Column]) -> Column:
    """The model's linear combination. A category adds the coefficient of its
    level, looked up in a map: a term for every level makes generated code too
    long for Java to compile, which then takes several times as long."""
    coefs = dict(zip(model.names, model.coefs))
    of_levels: dict[str, list[Column]] = {}
    for col, level, name in design.indicators:
        of_levels.setdefault(col, []).extend((F.lit(level), F.lit(coefs.pop(name))))
    out = F.lit(model.intercept)
    for name, b in coefs.items():
        out = out + F.lit(b) * overrides.get(name, F.col(name)).cast("double")
    for col, pairs in of_levels.items():
        out = out + F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(col)), F.lit(0.0))
    return out


@dataclass(frozen=True)
class LogitFit:
    model: LinearLogit
    std_errors: tuple[float, ...]  # intercept first, then the inputs
    n_obs: int
    log_likelihood: float
    ll_null: float

    @property
    def terms(self) -> list[str]:
        return ["const", *self.model.names]

    @property
    def coefficients(self) -> list[float]:
        return [self.model.intercept, *self.model.coefs]

    @property
    def df_model(self) -> int:
        return len(self.model.names)


def _require_full_rank(data: DataFrame) -> None:
    """Raise unless the features and the intercept are linearly independent:
    no feature may be constant, and their correlations (one distributed
    aggregate) must form a regular matrix."""
    correlations = Correlation.corr(data, "features").first()[0].toArray()
    if np.isnan(correlations).any() or np.linalg.eigvalsh(correlations)[0] < LEAST_EIGENVALUE:
        raise RankDeficientDesign("design is not of full column rank")


def fit_logit(rows: DataFrame, design: Design, t: str = "treatment_exposed", y: str = "conversion",
              max_iter: int = 100, tol: float = 1e-10) -> LogitFit:
    """Unpenalised logit of ``y`` on const, ``t`` and the design, with
    standard errors from the inverse information matrix."""
    encoded = design.encode(rows, keep=[t, y])
    names = [t, *design.feature_names]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(
        encoded.withColumn(t, F.col(t).cast("double"))
    ).select("features", F.col(y).cast("double").alias("label"))
    # Every iteration reads all rows; keep them encoded.
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_full_rank(data, names, max_iter, tol)
    finally:
        data.unpersist()


def _fit_full_rank(data: DataFrame, names: list[str], max_iter: int, tol: float) -> LogitFit:
    _require_full_rank(data)
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", fitIntercept=True, regParam=0.0, maxIter=max_iter, tol=tol,
        featuresCol="features", labelCol="label",
    )
    m = glr.fit(data)
    s = m.summary
    try:
        se = list(s.coefficientStandardErrors)
    except Exception as e:
        raise RankDeficientDesign(f"design is not of full column rank: {e}") from e
    coefs = [float(v) for v in m.coefficients]
    if any(math.isnan(v) for v in se):
        raise RankDeficientDesign("design is not of full column rank")
    # MLlib lists the intercept's standard error last.
    std_errors = (float(se[-1]), *[float(v) for v in se[:-1]])
    return LogitFit(
        LinearLogit(float(m.intercept), tuple(names), tuple(coefs)),
        std_errors,
        int(s.numInstances),
        -float(s.deviance) / 2.0,
        -float(s.nullDeviance) / 2.0,
    )


def coefficient_table(spark, fit: LogitFit) -> DataFrame:
    rows = []
    for term, b, se in zip(fit.terms, fit.coefficients, fit.std_errors):
        z = b / se
        rows.append((term, b, se, z, normal_two_sided_p(z), b - Z_975 * se, b + Z_975 * se))
    return spark.createDataFrame(
        rows, "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"
    )


def fit_statistics(spark, fit: LogitFit) -> DataFrame:
    llr = 2.0 * (fit.log_likelihood - fit.ll_null)
    row = (
        fit.n_obs,
        fit.df_model,
        fit.log_likelihood,
        fit.ll_null,
        1.0 - fit.log_likelihood / fit.ll_null,
        chi2_upper_tail(llr, fit.df_model),
    )
    return spark.createDataFrame(
        [row], "n_obs bigint, df_model int, log_likelihood double, ll_null double, pseudo_r2 double, llr_p_value double"
    )


def counterfactuals(df: DataFrame, fit: LogitFit, design: Design, t: str = "treatment_exposed") -> DataFrame:
    """Predicted conversion with treatment set to 0 and to 1 (other inputs as
    observed) and their difference; two expressions over the same rows, no
    copy of the data and no join."""
    out = score(df, fit.model, design, "pred_control", {t: F.lit(0.0)})
    out = score(out, fit.model, design, "pred_treat", {t: F.lit(1.0)})
    return out.withColumn("pred_effect", F.col("pred_treat") - F.col("pred_control"))
