"""Model-free uplift and what to do with it: cell scores, ranking curves,
top sets, expected profit, decision tables, labels and target lists.

The uplift of a row is the treated-minus-control conversion rate of its
channel x device cell (``u_score``); a second score uses segment x device
cells (``s_score``). Expected profit values a row at ``u_score * R - cost``,
``R`` the mean revenue of a conversion and cost the row's own media spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treatlift.operators import cells, curves, targeting
from treatlift.operators.ranking import top_fraction
from treatlift.plans.reports import PROFILE_DIMS, current, current_once
from treatlift.session import table_location

HARM_BELOW = -0.02
HIGH_SCORE = 0.10
EXAMPLE_SCORE = 0.5
TOP_SHARE = 0.1


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exposures with ``u_score``, ``s_score``, ``expected_revenue``
    and ``expected_profit``."""
    return cells.scored_by_cells(current_once(spark, data_dir))


def uplift_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel x device cells: arm sizes, rates and their difference."""
    ce = current(spark, data_dir)
    return cells.cell_effects(ce, cells.UPLIFT_CELL).orderBy(*cells.UPLIFT_CELL)


def cell_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).select("exposure_id", "u_score", "s_score")


def scalar_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control conversion rate and revenue per conversion, used as baselines."""
    return cells.scalar_rates(current(spark, data_dir))


def expected_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).select("exposure_id", "u_score", "expected_revenue", "expected_profit")


def uplift_by_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.mean_score_by_dims(scored(spark, data_dir), PROFILE_DIMS, "u_score")


def _decision(spark: SparkSession, data_dir: str, dim: str, extra=()) -> DataFrame:
    return targeting.decision_by(scored(spark, data_dir), dim, "u_score", extra)


def decision_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decision(spark, data_dir, "segment")


def decision_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decision(spark, data_dir, "device")


def decision_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _decision(spark, data_dir, "channel", extra=("impressions", "clicks"))
    return t.select("channel", "avg_uplift", "avg_profit", "avg_cost", "avg_impressions", "avg_clicks", "n_users")


def decision_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decision(spark, data_dir, "country")


def exclusions_by_segment_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.exclusions(scored(spark, data_dir))


def _scored_with_quantile(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    """Scored rows and the upper quartile of their channel-device score."""
    rows = current_once(spark, data_dir)
    q75 = cells.score_quantile(cells.cell_effects(rows, cells.UPLIFT_CELL), targeting.TARGET_QUANTILE)
    return cells.scored_by_cells(rows), q75


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, q75 = _scored_with_quantile(spark, data_dir)
    return targeting.decide(rows, "u_score", q75)


def target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most profitable rows above the upper quartile of uplift."""
    rows, q75 = _scored_with_quantile(spark, data_dir)
    return targeting.target_candidates(rows, "u_score", q75)


def decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target / do-not-target / exclude per current exposure; the decision
    table is written and read back."""
    labels = _labelled(spark, data_dir).select("exposure_id", "u_score", "expected_profit", "decision")
    path = table_location(spark, "decision_labels", data_dir)
    labels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decision_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.label_counts(_labelled(spark, data_dir))


def priority_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.priorities(scored(spark, data_dir))


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.uplift_curve(scored(spark, data_dir), "u_score")


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.qini_curve(scored(spark, data_dir), "u_score")


def top_fraction_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored(spark, data_dir).select("exposure_id", "u_score")
    return top_fraction(rows, "u_score", "exposure_id", TOP_SHARE).select("exposure_id", "k", "u_score")


def _consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.consensus(scored(spark, data_dir), "s_score", "u_score", TOP_SHARE, keep=PROFILE_DIMS)


def consensus_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consensus(spark, data_dir).select("exposure_id", "s_score", "u_score")


def consensus_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.shares(_consensus(spark, data_dir), PROFILE_DIMS)


def high_effect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.above(scored(spark, data_dir), "s_score", HIGH_SCORE).select("exposure_id", "s_score")


def future_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.future_targets(scored(spark, data_dir), "s_score", "u_score", HIGH_SCORE)


def harmed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.below(scored(spark, data_dir), "u_score", HARM_BELOW).select("exposure_id", "u_score")


def harmed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.shares(targeting.below(scored(spark, data_dir), "u_score", HARM_BELOW), PROFILE_DIMS)


def example_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("prior_spend_180d", "prior_visits_30d", "segment", "channel", "device", "country")
    return targeting.example_rows(scored(spark, data_dir), "s_score", EXAMPLE_SCORE, cols)

