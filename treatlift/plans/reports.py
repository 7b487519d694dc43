"""Batch reports over current exposures: arm comparisons, group effects,
descriptive statistics and binning.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the raw tables as
``<name>.parquet``. Current exposures (latest valid record per exposure,
text normalised) are derived from the raw ``exposures`` inside the plan, so
Catalyst prunes the scan to the columns each report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.operators import effects, stats
from treatlift.operators.current import current_exposures
from treatlift.session import table_location
from treatlift.sources.scratch import scratch_table
from treatlift.sources.tables import read_table

GROUP_DIMS = ("country", "segment", "channel", "device")
PROFILE_DIMS = ("segment", "channel", "device", "country")
REPORT_DIMS = ("campaign_id", "segment", "country", "device", "channel")
DESCRIBED = ("prior_visits_30d", "prior_spend_180d", "impressions", "clicks", "spend_usd", "revenue_usd")
CORRELATED = ("prior_visits_30d", "prior_spend_180d", "treatment_exposed", "conversion", "impressions", "clicks", "spend_usd")
SPEND_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exposures read from ``data_dir``."""
    return current_exposures(read_table(spark, data_dir, "exposures"))


ANALYSIS_COLUMNS = (
    "exposure_id", "user_id", "campaign_id", "segment", "country", "device", "channel",
    "prior_visits_30d", "prior_spend_180d", "treatment_exposed", "conversion",
    "impressions", "clicks", "spend_usd", "revenue_usd",
)


def current_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exposures materialised once (analysis columns only), for jobs
    that read them in several branches: each branch would otherwise repeat
    the scan and the de-duplicating shuffle, since pruning gives every branch
    its own column set."""
    return scratch_table(current(spark, data_dir).select(*ANALYSIS_COLUMNS), "current-exposures")


def balance_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate balance: mean prior visits and prior spend per arm."""
    ce = current(spark, data_dir)
    return effects.means_by(ce, "treatment_exposed", {"mean_visits": "prior_visits_30d", "mean_spend": "prior_spend_180d"})


def mediators_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mediator screen: impressions, clicks and media spend rise with treatment,
    so they are reported but never used as model inputs."""
    ce = current(spark, data_dir)
    return effects.means_by(
        ce,
        "treatment_exposed",
        {"mean_impressions": "impressions", "mean_clicks": "clicks", "mean_spend_usd": "spend_usd"},
        count_as=None,
    )


def confounder_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confounder screen: covariate means among converters and non-converters."""
    ce = current(spark, data_dir)
    return effects.means_by(ce, "conversion", {"mean_visits": "prior_visits_30d", "mean_spend": "prior_spend_180d"})


def conversion_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.conversion_by_arm(current(spark, data_dir))


def naive_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted treated-minus-control conversion rate."""
    return effects.naive_ate(current(spark, data_dir))


def rate_by_dim_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.rate_by_dims_and_arm(current(spark, data_dir), GROUP_DIMS)


def rate_pivot_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.rate_pivot(current(spark, data_dir), "campaign_id")


def effect_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heterogeneous effect by country, largest first."""
    return effects.effect_by(current(spark, data_dir), "country")


def effect_by_all_dims_report(ce: DataFrame) -> DataFrame:
    return effects.effect_by_dims(ce, REPORT_DIMS)


def effect_by_all_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign effect report over every grouping dimension in one scan; the
    report is written as a table and read back."""
    report = effect_by_all_dims_report(current(spark, data_dir))
    path = table_location(spark, "effect_report", data_dir)
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("dim", "dim_value")


def treatment_rate_by_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where treatment was targeted: share of treated rows per value."""
    return effects.treatment_rate_by_dims(current(spark, data_dir), ("segment", "country", "device", "channel"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.value_shares(current(spark, data_dir), PROFILE_DIMS).orderBy("dim", F.col("share").desc(), "dim_value")


def describe_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(current_once(spark, data_dir), DESCRIBED)


def corr_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(current(spark, data_dir), CORRELATED)


def quantile_prior_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.quantiles(current(spark, data_dir), "prior_spend_180d", SPEND_QUANTILES)


def quantile_prior_spend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(current(spark, data_dir), "prior_spend_180d", SPEND_QUANTILES)


def distinct_users_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_users(current(spark, data_dir), "campaign_id")


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_users_estimate(current(spark, data_dir), "campaign_id")


def user_exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: exposures, treated exposures, conversions, first and last
    event. The shared unidentified id is one heavy group; the aggregate is
    partial, so it never reaches one task whole."""
    return stats.per_user_counts(current(spark, data_dir))


def spend_groups(ce: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """Current exposures with the prior-spend tertile; the edges as well."""
    edges = stats.tertile_edges(ce, "prior_spend_180d")
    return stats.with_tertile(ce, "prior_spend_180d", edges), edges


def spend_group_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency tertiles of prior spend: edges, ranges and sizes."""
    binned, edges = spend_groups(current_once(spark, data_dir))
    return stats.bin_table(binned, "prior_spend_180d", edges)


def effect_by_spend_group(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = spend_groups(current_once(spark, data_dir))
    return (
        binned.filter(F.col("spend_group").isNotNull())
        .groupBy("spend_group_bin", "spend_group")
        .agg(
            F.avg(F.when(F.col("treatment_exposed") == 0, F.col("conversion"))).alias("rate_control"),
            F.avg(F.when(F.col("treatment_exposed") == 1, F.col("conversion"))).alias("rate_treated"),
        )
        .orderBy("spend_group_bin")
        .select("spend_group", "rate_control", "rate_treated", (F.col("rate_treated") - F.col("rate_control")).alias("effect"))
    )


def treatment_rate_by_spend_group(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = spend_groups(current_once(spark, data_dir))
    return (
        binned.filter(F.col("spend_group").isNotNull())
        .groupBy("spend_group_bin", "spend_group")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("treatment_exposed").alias("treatment_rate"))
        .orderBy("spend_group_bin")
        .select("spend_group", "n_rows", "treatment_rate")
    )


def roi_by_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on media spend, (revenue - spend) / spend, per value of each
    dimension and of the prior-spend tertile; refunds count as negative."""
    binned, _ = spend_groups(current_once(spark, data_dir))
    long = effects.stack_dims(binned, (*PROFILE_DIMS, "spend_group"), "revenue_usd", "spend_usd")
    sums = long.groupBy("dim", "dim_value").agg(
        F.sum("revenue_usd").alias("revenue"), F.sum("spend_usd").alias("spend")
    )
    revenue = F.col("revenue")
    return sums.select(
        "dim",
        "dim_value",
        "revenue",
        "spend",
        F.when(F.col("spend") != 0, (revenue - F.col("spend")) / F.col("spend")).alias("roi"),
    ).orderBy("dim", "dim_value")
