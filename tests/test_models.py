"""Models against exact solutions computed independently with numpy, and
the identities their fits must satisfy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from treatlift.operators import models
from treatlift.operators.design import Design, fit_design
from treatlift.plans import scoring


def _matrix(rows, design):
    enc = design.encode(rows, keep=["exposure_id", "treatment_exposed", "conversion"]).orderBy("exposure_id")
    pdf = enc.toPandas()
    x = pdf[design.feature_names].to_numpy(dtype=float)
    return pdf, x


def _newton_logistic(x, y, ridge):
    """Minimise ridge/2*|w|^2 + log loss with an unpenalised intercept."""
    xa = np.column_stack([np.ones(len(x)), x])
    pen = np.full(xa.shape[1], ridge)
    pen[0] = 0.0
    w = np.zeros(xa.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + pen * w
        h = (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(h, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w, xa


@pytest.fixture(scope="module")
def rows(spark):
    return scoring.model_rows(spark, data_dir("sf0.001"))


def test_propensity_matches_exact_minimiser(spark, rows):
    design = fit_design(rows)
    model = models.fit_propensity(rows, design)
    scored = models.score(rows, model, design, "propensity_score").orderBy("exposure_id").toPandas()
    pdf, x = _matrix(rows, design)
    w, xa = _newton_logistic(x, pdf["treatment_exposed"].to_numpy(float), 1.0)
    exact = 1 / (1 + np.exp(-xa @ w))
    got = scored["propensity_score"].to_numpy()
    assert np.max(np.abs(got - exact) / exact) < 1e-4


def test_propensity_mean_equals_treatment_rate(spark):
    r = scoring.propensity_calibration(spark, data_dir("sf0.01")).first()
    assert r["n_rows"] > 0
    assert abs(r["mean_score"] - r["treatment_rate"]) < 1e-5


def test_logit_matches_newton_mle_and_inverse_information(spark, rows):
    design = fit_design(rows)
    fit = models.fit_logit(rows, design)
    pdf, x = _matrix(rows, design)
    xt = np.column_stack([pdf["treatment_exposed"].to_numpy(float), x])
    y = pdf["conversion"].to_numpy(float)
    w, xa = _newton_logistic(xt, y, 0.0)
    p = 1 / (1 + np.exp(-xa @ w))
    cov = np.linalg.inv((xa * (p * (1 - p))[:, None]).T @ xa)
    assert np.allclose(fit.coefficients, w, rtol=1e-5, atol=1e-7)
    assert np.allclose(fit.std_errors, np.sqrt(np.diag(cov)), rtol=1e-4, atol=1e-8)
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert math.isclose(fit.log_likelihood, ll, rel_tol=1e-7)
    table = {r["term"]: r for r in models.coefficient_table(spark, fit).collect()}
    assert list(table)[:2] == ["const", "treatment_exposed"]
    t = table["treatment_exposed"]
    assert math.isclose(t["z"], t["coef"] / t["std_err"])


def test_counterfactual_factual_means_equal_arm_rates(spark, rows):
    design = fit_design(rows)
    fit = models.fit_logit(rows, design)
    cf = models.counterfactuals(rows, fit, design)
    factual = F.when(F.col("treatment_exposed") == 1, F.col("pred_treat")).otherwise(F.col("pred_control"))
    for r in cf.groupBy("treatment_exposed").agg(F.avg(factual).alias("m"), F.avg("conversion").alias("y")).collect():
        assert abs(r["m"] - r["y"]) < 1e-6


def test_rank_deficient_design_raises(spark):
    # Made-up rows: the second numeric input is twice the first.
    df = spark.createDataFrame(
        [(i, i % 2, (i * 7) % 3 // 2, float(i % 5), float(2 * (i % 5))) for i in range(200)],
        "exposure_id long, treatment_exposed int, conversion int, a double, b double",
    )
    with pytest.raises(models.RankDeficientDesign):
        models.fit_logit(df, Design(("a", "b"), {}))


def test_logit_encodes_each_row_once(spark, rows):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return x

    design = fit_design(rows)
    stored = rows.withColumn("prior_spend_180d", counted("prior_spend_180d"))
    assert models.fit_logit(stored, design).n_obs == read.value == rows.count()
