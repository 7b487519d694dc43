"""Model-based jobs: design levels, propensity scores and strata, the
adjusted logit with inference and counterfactual predictions, S- and
T-learner forests, the end-to-end scoring run, and prospect scoring.

Models are fitted on current exposures whose numeric inputs are both
non-null. That narrow projection is written once per job, because level
discovery, every fit and scoring read it again, most of them a few columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.functions.text import clean_lower, clean_upper
from treatlift.operators import cells, learners, models, targeting
from treatlift.operators.design import CATEGORICAL_INPUTS, NUMERIC_INPUTS, complete_inputs, fit_design
from treatlift.operators.effects import stack_dims
from treatlift.operators.ranking import quantile_values
from treatlift.plans.reports import PROFILE_DIMS, current, current_once
from treatlift.session import table_location
from treatlift.sources.scratch import scratch_table
from treatlift.sources.tables import input_state, read_table
from treatlift.sources.versions import read_latest, write_next

MODEL_COLUMNS = (
    "exposure_id", "user_id", "treatment_exposed", "conversion", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS,
    "spend_usd", "revenue_usd",
)
STRATA = ("low", "medium", "high")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exposures usable by the models, materialised once."""
    return scratch_table(complete_inputs(current(spark, data_dir)).select(*MODEL_COLUMNS), "model-rows")


def design_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels of the model inputs and the baseline of each column."""
    design = fit_design(current(spark, data_dir))
    return design.level_table(spark).orderBy("column_name", "level")


def _propensity(rows: DataFrame):
    design = fit_design(rows)
    model = models.fit_propensity(rows, design)
    return models.score(rows, model, design, "propensity_score")


def propensity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models' rows with ``propensity_score``."""
    return _propensity(model_rows(spark, data_dir))


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(model_rows(spark, data_dir)).select("exposure_id", "propensity_score")


def propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean propensity equals the treatment rate at the optimum (free intercept)."""
    scored = _propensity(model_rows(spark, data_dir))
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("propensity_score").alias("mean_score"),
        F.avg("treatment_exposed").alias("treatment_rate"),
    )


def propensity_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per arm within propensity tertiles (right-closed edges)."""
    scored = _propensity(model_rows(spark, data_dir))
    e1, e2 = quantile_values(scored, "propensity_score", [1 / 3, 2 / 3])
    p = F.col("propensity_score")
    stratum = F.when(p <= e1, STRATA[0]).when(p <= e2, STRATA[1]).otherwise(STRATA[2])
    order = F.when(F.col("propensity_class") == STRATA[0], 1).when(F.col("propensity_class") == STRATA[1], 2).otherwise(3)
    return (
        scored.withColumn("propensity_class", stratum)
        .groupBy("propensity_class")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.when(F.col("treatment_exposed") == 0, F.col("conversion"))).alias("rate_control"),
            F.avg(F.when(F.col("treatment_exposed") == 1, F.col("conversion"))).alias("rate_treated"),
        )
        .orderBy(order)
    )


def _logit(spark: SparkSession, data_dir: str):
    rows = model_rows(spark, data_dir)
    design = fit_design(rows)
    return rows, design, models.fit_logit(rows, design)


def logit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit = _logit(spark, data_dir)
    return models.coefficient_table(spark, fit)


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit = _logit(spark, data_dir)
    return models.fit_statistics(spark, fit)


def _counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, design, fit = _logit(spark, data_dir)
    return models.counterfactuals(rows, fit, design)


def counterfactual_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counterfactual(spark, data_dir).select("exposure_id", "pred_control", "pred_treat", "pred_effect")


def adjusted_vs_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arm difference next to the mean model-adjusted effect per group."""
    cf = _counterfactual(spark, data_dir)
    long = stack_dims(cf, PROFILE_DIMS, "treatment_exposed", "conversion", "pred_effect")
    rate_t = F.avg(F.when(F.col("treatment_exposed") == 1, F.col("conversion")))
    rate_c = F.avg(F.when(F.col("treatment_exposed") == 0, F.col("conversion")))
    return (
        long.groupBy("dim", "dim_value")
        .agg((rate_t - rate_c).alias("manual_effect"), F.avg("pred_effect").alias("model_effect"))
        .orderBy("dim", "dim_value")
    )


def s_learner_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return learners.s_learner(rows, fit_design(rows))


def t_learner_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return learners.t_learner(rows, fit_design(rows))


def learner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the one-model and two-model effects over the same rows."""
    rows = model_rows(spark, data_dir)
    design = fit_design(rows)
    train, bins = learners.training_rows(rows, design)
    s_model, t_models = learners.fit_both(train, design)
    both = learners.with_both_effects(rows, s_model, t_models, design, bins)
    return both.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.corr("s_learner_effect", "t_learner_effect").alias("corr"),
        F.avg("s_learner_effect").alias("mean_s"),
        F.avg("t_learner_effect").alias("mean_t"),
    )


def conversion_revenue(spark: SparkSession, data_dir: str) -> float | None:
    """Mean revenue of a conversion over all current exposures, those without
    the models' numeric inputs included."""
    return cells.revenue_per_conversion(current(spark, data_dir))


def score_all(rows: DataFrame, revenue: float | None) -> DataFrame:
    """Every model's output for every fitted row, valued at
    ``uplift_score * revenue - spend_usd`` with ``uplift_score`` the T-learner
    effect."""
    design = fit_design(rows)
    # The fits don't need each other, so their jobs share the cluster.
    with ThreadPoolExecutor(2) as pool:
        prop, logit = (pool.submit(fit, rows, design) for fit in (models.fit_propensity, models.fit_logit))
        train, bins = learners.training_rows(rows, design)
        s_model, t_models = learners.fit_both(train, design)
    # Every model adds columns to the same rows.
    out = models.score(rows, prop.result(), design, "propensity_score")
    out = models.counterfactuals(out, logit.result(), design)
    out = learners.with_both_effects(out, s_model, t_models, design, bins)
    out = out.withColumn("uplift_score", F.col("t_learner_effect"))
    return cells.with_expected_profit(out, "uplift_score", revenue)


SCORED_COLUMNS = (
    "exposure_id", "propensity_score", "pred_control", "pred_treat", "pred_effect",
    "s_learner_effect", "t_learner_effect", "uplift_score", "expected_profit",
)


def uplift_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end scoring; the scored table is written once and read back."""
    scored = score_all(model_rows(spark, data_dir), conversion_revenue(spark, data_dir)).select(*SCORED_COLUMNS)
    return write_next(scored, table_location(spark, "scored_exposures", data_dir), input_state(spark, data_dir, "exposures"))


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scored table, from a new scoring run if there is none or the
    exposures have changed since."""
    found = read_latest(spark, table_location(spark, "scored_exposures", data_dir), input_state(spark, data_dir, "exposures"))
    return uplift_scoring_run(spark, data_dir) if found is None else found


def normalised_prospects(prospects: DataFrame) -> DataFrame:
    return prospects.select(
        "prospect_id",
        "user_id",
        "campaign_id",
        "requested_at",
        clean_lower("segment").alias("segment"),
        clean_upper("country").alias("country"),
        clean_lower("device").alias("device"),
        clean_lower("channel").alias("channel"),
        "prior_visits_30d",
        "prior_spend_180d",
    )


def _unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns").select(
        F.col("campaign_id").alias("_campaign"), F.col("unit_cost_usd").alias("_unit_cost")
    )


def prospect_uplift_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-model forest uplift for every prospect. Unseen or null category
    levels encode as the baseline; prospects with a null numeric input get
    null scores."""
    rows = model_rows(spark, data_dir)
    design = fit_design(rows)
    train, bins = learners.training_rows(rows, design)
    arm_models = learners.t_learner_models(train, design)
    pros = normalised_prospects(read_table(spark, data_dir, "prospects"))
    complete = complete_inputs(pros)
    scored = learners.t_learner_score(complete, arm_models, design, ["prospect_id", "campaign_id"], bins).select(
        "prospect_id", "campaign_id", F.col("t_learner_effect").alias("uplift_score")
    )
    missing = pros.filter(F.col("prior_visits_30d").isNull() | F.col("prior_spend_180d").isNull()).select(
        "prospect_id", "campaign_id", F.lit(None).cast("double").alias("uplift_score")
    )
    allp = scored.unionByName(missing)
    costs = _unit_costs(spark, data_dir)
    revenue = F.lit(conversion_revenue(spark, data_dir)).cast("double")
    valued = allp.join(costs, allp["campaign_id"] == costs["_campaign"], "left").select(
        "prospect_id", "uplift_score", (F.col("uplift_score") * revenue - F.col("_unit_cost")).alias("expected_profit")
    )
    path = table_location(spark, "prospect_scores", data_dir)
    valued.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prospect_cell_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prospects with the channel x device cell uplift of current
    exposures, value them at the campaign's unit cost and label them."""
    ce = current_once(spark, data_dir)
    u_cells = cells.cell_effects(ce, cells.UPLIFT_CELL)
    pros = normalised_prospects(read_table(spark, data_dir, "prospects")).select("prospect_id", "campaign_id", "channel", "device")
    scored = cells.with_cell_score(pros, u_cells, cells.UPLIFT_CELL, "u_score")
    costs = _unit_costs(spark, data_dir)
    profit = F.col("u_score") * F.lit(cells.revenue_per_conversion(ce)).cast("double") - F.col("_unit_cost")
    decision = (
        F.when(F.col("u_score") < targeting.EXCLUDE_BELOW, F.lit("exclude"))
        .when(F.col("expected_profit") > 0, F.lit("target"))
        .otherwise(F.lit("do_not_target"))
    )
    out = (
        scored.join(costs, scored["campaign_id"] == costs["_campaign"], "left")
        .select("prospect_id", "u_score", profit.alias("expected_profit"))
        .withColumn("decision", decision)
    )
    path = table_location(spark, "prospect_cell_targets", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prospect_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospect category levels absent from current exposures."""
    seen = stack_dims(current(spark, data_dir), CATEGORICAL_INPUTS).distinct()
    pros = normalised_prospects(read_table(spark, data_dir, "prospects"))
    levels = stack_dims(pros, CATEGORICAL_INPUTS)
    return (
        levels.join(seen, ["dim", "dim_value"], "left_anti")
        .groupBy(F.col("dim").alias("column_name"), F.col("dim_value").alias("level"))
        .agg(F.count(F.lit(1)).alias("n_prospects"))
        .orderBy("column_name", "level")
    )


def learned_decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way labels from the two-model forest uplift in the scored table."""
    scored = scored_table(spark, data_dir)
    q75 = targeting.upper_quantile(scored, "uplift_score")
    return targeting.decide(scored, "uplift_score", q75).select("exposure_id", "uplift_score", "expected_profit", "decision")


def learned_target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 profitable rows above the upper quartile of forest uplift, from
    the scored table."""
    scored = scored_table(spark, data_dir)
    q75 = targeting.upper_quantile(scored, "uplift_score")
    return targeting.target_candidates(scored, "uplift_score", q75)
