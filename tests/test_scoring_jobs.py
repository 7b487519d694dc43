"""Jobs that fit or use models, against values worked out apart from them: SQL
over the raw tables, and identities between the scores. The forests are small
here, which no checked relation depends on."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from compare import assert_same_rows, data_dir, duck
from treatlift.plans import reports, scoring
from treatlift.plans.reports_sql import with_ce

COMPLETE = "prior_visits_30d IS NOT NULL AND prior_spend_180d IS NOT NULL"

DESIGN_LEVELS_SQL = with_ce("SELECT * EXCLUDE (r), r = 1 AS is_baseline FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS level, '{c}_' || {c} AS feature, dense_rank() OVER (ORDER BY {c}) AS r "
    f"FROM ce WHERE {c} IS NOT NULL" for c in ("segment", "channel", "device", "country")) + ")")

PROSPECTS_CTE = """
pros AS (
  SELECT prospect_id, campaign_id, NULLIF(LOWER(TRIM(segment)), '') AS segment, NULLIF(UPPER(TRIM(country)), '') AS country,
    NULLIF(LOWER(TRIM(device)), '') AS device, NULLIF(LOWER(TRIM(channel)), '') AS channel
  FROM prospects
)"""

UNSEEN_LEVELS_SQL = with_ce("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS n_prospects FROM pros "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM ce WHERE {c} IS NOT NULL) GROUP BY ALL"
    for c in ("segment", "channel", "device", "country")), PROSPECTS_CTE)

CELL_TARGETING_SQL = with_ce("""
SELECT prospect_id, u_score, profit AS expected_profit,
  CASE WHEN u_score < -0.02 THEN 'exclude' WHEN profit > 0 THEN 'target' ELSE 'do_not_target' END AS decision
FROM (
  SELECT prospect_id, u_score, u_score * (SELECT avg(revenue_usd) FROM ce WHERE conversion = 1) - unit_cost_usd AS profit
  FROM pros LEFT JOIN cells USING (channel, device) LEFT JOIN campaigns USING (campaign_id))""", PROSPECTS_CTE, """
cells AS (
  SELECT channel, device, avg(conversion) FILTER (WHERE treatment_exposed = 1)
    - avg(conversion) FILTER (WHERE treatment_exposed = 0) AS u_score
  FROM ce WHERE channel IS NOT NULL AND device IS NOT NULL GROUP BY channel, device
)""")


@pytest.fixture(scope="module")
def where():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(where):
    """Current exposures that the models can use, by SQL."""
    return duck(where).execute(with_ce(f"SELECT * FROM ce WHERE {COMPLETE}")).df().set_index("exposure_id").sort_index()


@pytest.fixture(scope="module")
def revenue(where):
    return duck(where).execute(with_ce("SELECT avg(revenue_usd) FROM ce WHERE conversion = 1")).fetchone()[0]


@pytest.fixture(scope="module")
def scores(spark, where):
    found = scoring.uplift_scoring_run(spark, where)
    assert tuple(found.columns) == scoring.SCORED_COLUMNS
    return found.toPandas().set_index("exposure_id").sort_index()


def test_scoring_run_covers_and_values_every_usable_row(scores, rows, revenue):
    assert scores.index.equals(rows.index)
    assert scores[["propensity_score", "pred_control", "pred_treat"]].stack().between(0, 1).all()
    assert scores[["s_learner_effect", "t_learner_effect"]].stack().between(-1, 1).all()
    assert (scores["uplift_score"] == scores["t_learner_effect"]).all()
    np.testing.assert_allclose(scores["pred_effect"], scores["pred_treat"] - scores["pred_control"])
    np.testing.assert_allclose(scores["expected_profit"], scores["uplift_score"] * revenue - rows["spend_usd"])


def test_learner_agreement_is_that_of_the_scored_table(spark, where, scores):
    found = scoring.learner_agreement(spark, where).first()
    s, t = scores["s_learner_effect"], scores["t_learner_effect"]
    assert found.n_rows == len(scores)
    assert (found["corr"], found.mean_s, found.mean_t) == pytest.approx((s.corr(t), s.mean(), t.mean()))


def test_labels_and_candidates_follow_from_the_scores(spark, where, scores):
    labels = scoring.learned_decision_labels(spark, where).toPandas().set_index("exposure_id").sort_index()
    assert labels.index.equals(scores.index)
    np.testing.assert_allclose(labels["uplift_score"], scores["uplift_score"])
    uplift, profit = labels["uplift_score"], labels["expected_profit"]
    targets = (profit > 0) & (uplift > np.quantile(uplift, 0.75)) & (uplift >= -0.02)
    assert (labels["decision"] == np.where(uplift < -0.02, "exclude", np.where(targets, "target", "do_not_target"))).all()
    best = labels[targets].reset_index().sort_values(["expected_profit", "exposure_id"], ascending=[False, True])[:100]
    found = scoring.learned_target_candidates(spark, where).collect()
    assert [row.k for row in found] == list(range(1, len(best) + 1))
    assert [row.expected_profit for row in found] == pytest.approx(best["expected_profit"].tolist())


def test_propensity_strata_are_tertiles_of_the_score(spark, where, scores, rows):
    p = scores["propensity_score"]
    low, high = np.quantile(p, [1 / 3, 2 / 3])
    stratum = np.where(p <= low, "low", np.where(p <= high, "medium", "high"))
    found = scoring.propensity_strata(spark, where).collect()
    assert [row.propensity_class for row in found] == ["low", "medium", "high"]
    for row in found:
        own = rows[stratum == row.propensity_class]
        rates = own.groupby("treatment_exposed")["conversion"].mean()
        assert abs(row.n_rows - len(own)) <= 1  # a score on the edge may differ in its last digit
        assert (row.rate_control, row.rate_treated) == pytest.approx((rates[0], rates[1]), abs=0.01)


def test_fit_statistics_follow_from_the_predictions(spark, where, scores, rows):
    found = scoring.logit_fit_stats(spark, where).first()
    p = np.where(rows["treatment_exposed"] == 1, scores["pred_treat"], scores["pred_control"])
    y, rate = rows["conversion"], rows["conversion"].mean()
    fitted = np.log(np.where(y == 1, p, 1 - p)).sum()
    null = len(y) * (rate * np.log(rate) + (1 - rate) * np.log(1 - rate))
    assert found.n_obs == len(y) and 0 <= found.llr_p_value <= 1
    assert (found.log_likelihood, found.ll_null, found.pseudo_r2) == pytest.approx((fitted, null, 1 - fitted / null), rel=1e-6)


def test_adjusted_effects_next_to_plain_ones(spark, where, scores, rows):
    found = {(row.dim, row.dim_value): row for row in scoring.adjusted_vs_manual(spark, where).collect()}
    both = rows.join(scores["pred_effect"])
    expected = {(dim, value): own for dim in reports.PROFILE_DIMS for value, own in both.groupby(dim)}
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        rates = own.groupby("treatment_exposed")["conversion"].mean()
        assert found[key].model_effect == pytest.approx(own["pred_effect"].mean())
        assert found[key].manual_effect == (pytest.approx(rates[1] - rates[0]) if len(rates) == 2 else None)


def test_prospects_are_scored_unless_an_input_is_missing(spark, where, revenue):
    found = scoring.prospect_uplift_scoring(spark, where).toPandas().set_index("prospect_id").sort_index()
    sql = f"SELECT prospect_id, {COMPLETE} AS complete, unit_cost_usd FROM prospects LEFT JOIN campaigns USING (campaign_id)"
    expected = duck(where).execute(sql).df().set_index("prospect_id").sort_index()
    assert found.index.equals(expected.index)
    assert (found["uplift_score"].notna() == expected["complete"]).all()
    assert found["uplift_score"].dropna().between(-1, 1).all()
    np.testing.assert_allclose(found["expected_profit"], found["uplift_score"] * revenue - expected["unit_cost_usd"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (scoring.design_levels, DESIGN_LEVELS_SQL),
    (scoring.prospect_unseen_levels, UNSEEN_LEVELS_SQL),
    (scoring.prospect_cell_targeting, CELL_TARGETING_SQL),
])
def test_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_approximate_quantiles_lie_near_the_exact_ranks(spark, where):
    spend = duck(where).execute(with_ce("SELECT prior_spend_180d FROM ce WHERE prior_spend_180d IS NOT NULL")).df().to_numpy()[:, 0]
    for row in reports.quantile_prior_spend_approx(spark, where).collect():
        assert row.value in spend
        assert (spend < row.value).mean() - 0.001 <= row.q <= (spend <= row.value).mean() + 0.001


def test_estimated_users_are_near_the_exact_count(spark, where):
    exact = {row.campaign_id: row for row in reports.distinct_users_by_campaign(spark, where).collect()}
    found = reports.distinct_users_approx(spark, where).collect()
    assert [row.campaign_id for row in found] == sorted(exact)
    for row in found:
        assert row.n_rows == exact[row.campaign_id].n_rows >= row.n_users_est
        assert row.n_users_est == pytest.approx(exact[row.campaign_id].n_users, rel=0.05)
