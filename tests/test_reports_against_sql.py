"""Batch reports and cell-score decisions agree with reference SQL in DuckDB,
on the regular tables and on the small copy with nulls, repeats and
repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir
from treatlift.plans import decisions, decisions_sql, reports, reports_sql

CASES = {
    "balance_by_arm": (reports.balance_by_arm, reports_sql.BALANCE_BY_ARM_SQL),
    "mediators_by_arm": (reports.mediators_by_arm, reports_sql.MEDIATORS_BY_ARM_SQL),
    "confounder_by_outcome": (reports.confounder_by_outcome, reports_sql.CONFOUNDER_BY_OUTCOME_SQL),
    "conversion_by_arm": (reports.conversion_by_arm, reports_sql.CONVERSION_BY_ARM_SQL),
    "naive_ate": (reports.naive_ate, reports_sql.NAIVE_ATE_SQL),
    "rate_by_dim_arm": (reports.rate_by_dim_arm, reports_sql.RATE_BY_DIM_ARM_SQL),
    "rate_pivot_campaign": (reports.rate_pivot_campaign, reports_sql.RATE_PIVOT_CAMPAIGN_SQL),
    "effect_by_country": (reports.effect_by_country, reports_sql.EFFECT_BY_COUNTRY_SQL),
    "effect_by_all_dims": (reports.effect_by_all_dims, reports_sql.EFFECT_BY_ALL_DIMS_SQL),
    "treatment_rate_by_dim": (reports.treatment_rate_by_dim, reports_sql.TREATMENT_RATE_BY_DIM_SQL),
    "value_shares": (reports.value_shares, reports_sql.VALUE_SHARES_SQL),
    "distinct_users_by_campaign": (reports.distinct_users_by_campaign, reports_sql.DISTINCT_USERS_BY_CAMPAIGN_SQL),
    "user_exposure_counts": (reports.user_exposure_counts, reports_sql.USER_EXPOSURE_COUNTS_SQL),
    "quantile_prior_spend": (reports.quantile_prior_spend, reports_sql.QUANTILE_PRIOR_SPEND_SQL),
    "describe_covariates": (reports.describe_covariates, reports_sql.DESCRIBE_COVARIATES_SQL),
    "corr_covariates": (reports.corr_covariates, reports_sql.CORR_COVARIATES_SQL),
    "spend_group_bins": (reports.spend_group_bins, reports_sql.SPEND_GROUP_BINS_SQL),
    "effect_by_spend_group": (reports.effect_by_spend_group, reports_sql.EFFECT_BY_SPEND_GROUP_SQL),
    "treatment_rate_by_spend_group": (reports.treatment_rate_by_spend_group, reports_sql.TREATMENT_RATE_BY_SPEND_GROUP_SQL),
    "roi_by_dim": (reports.roi_by_dim, reports_sql.ROI_BY_DIM_SQL),
    "uplift_cells": (decisions.uplift_cells, decisions_sql.UPLIFT_CELLS_SQL),
    "cell_uplift_scores": (decisions.cell_uplift_scores, decisions_sql.CELL_UPLIFT_SCORES_SQL),
    "scalar_rates": (decisions.scalar_rates, decisions_sql.SCALAR_RATES_SQL),
    "expected_profit": (decisions.expected_profit, decisions_sql.EXPECTED_PROFIT_SQL),
    "uplift_by_dim": (decisions.uplift_by_dim, decisions_sql.UPLIFT_BY_DIM_SQL),
    "decision_by_segment": (decisions.decision_by_segment, decisions_sql.DECISION_BY_SEGMENT_SQL),
    "decision_by_device": (decisions.decision_by_device, decisions_sql.DECISION_BY_DEVICE_SQL),
    "decision_by_channel": (decisions.decision_by_channel, decisions_sql.DECISION_BY_CHANNEL_SQL),
    "decision_by_country": (decisions.decision_by_country, decisions_sql.DECISION_BY_COUNTRY_SQL),
    "exclusions_by_segment_channel": (decisions.exclusions_by_segment_channel, decisions_sql.EXCLUSIONS_BY_SEGMENT_CHANNEL_SQL),
    "target_candidates": (decisions.target_candidates, decisions_sql.TARGET_CANDIDATES_SQL),
    "decision_labels": (decisions.decision_labels, decisions_sql.DECISION_LABELS_SQL),
    "decision_label_counts": (decisions.decision_label_counts, decisions_sql.DECISION_LABEL_COUNTS_SQL),
    "priority_dims": (decisions.priority_dims, decisions_sql.PRIORITY_DIMS_SQL),
    "uplift_curve": (decisions.uplift_curve, decisions_sql.UPLIFT_CURVE_SQL),
    "qini_curve": (decisions.qini_curve, decisions_sql.QINI_CURVE_SQL),
    "top_fraction_uplift": (decisions.top_fraction_uplift, decisions_sql.TOP_FRACTION_UPLIFT_SQL),
    "consensus_top": (decisions.consensus_top, decisions_sql.CONSENSUS_TOP_SQL),
    "consensus_shares": (decisions.consensus_shares, decisions_sql.CONSENSUS_SHARES_SQL),
    "high_effect_rows": (decisions.high_effect_rows, decisions_sql.HIGH_EFFECT_ROWS_SQL),
    "future_targets": (decisions.future_targets, decisions_sql.FUTURE_TARGETS_SQL),
    "harmed_rows": (decisions.harmed_rows, decisions_sql.HARMED_ROWS_SQL),
    "harmed_shares": (decisions.harmed_shares, decisions_sql.HARMED_SHARES_SQL),
    "example_profiles": (decisions.example_profiles, decisions_sql.EXAMPLE_PROFILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    assert_same_rows(job(spark, where), sql, where)
