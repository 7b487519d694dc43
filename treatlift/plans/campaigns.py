"""Campaign results and reach, and whom to contact next: lists within each
campaign's budget, and a plan for one budget that all campaigns share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.functions.text import utc_date
from treatlift.operators import budget, cells
from treatlift.operators.effects import difference_with_interval
from treatlift.operators.ranking import positions_by
from treatlift.operators.reach import SUMMARY, daily_summaries, reach
from treatlift.plans import loads, scoring
from treatlift.plans.reports import current
from treatlift.session import require_checkpoint_dir, table_location
from treatlift.sources.parts import PartedTable
from treatlift.sources.tables import input_state, read_table

#: Part of what it would cost to contact every candidate.
BUDGET_SHARE = 0.2


def contact_candidates(targets: DataFrame, users: DataFrame) -> DataFrame:
    """``campaign_id, user_id, prospect_id, expected_profit``: of ``targets``
    the best one of each user and campaign (ties by prospect_id), without
    users who are unknown, opted out or test accounts."""
    reachable = users.where("not coalesce(email_opt_out, false) and not coalesce(is_test, false)").select("user_id")
    best = F.min(F.struct((-F.col("expected_profit")).alias("loss"), "prospect_id")).alias("best")
    found = targets.join(reachable, "user_id", "left_semi").groupBy("campaign_id", "user_id").agg(best)
    return found.select("campaign_id", "user_id", "best.prospect_id", (-F.col("best.loss")).alias("expected_profit"))


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable prospects who may be contacted, with their campaign's cost
    and budget."""
    chosen = scoring.prospect_cell_targeting(spark, data_dir).where("decision = 'target'")
    prospects = read_table(spark, data_dir, "prospects").select("prospect_id", "user_id", "campaign_id")
    targets = prospects.join(chosen.select("prospect_id", "expected_profit"), "prospect_id")
    costs = read_table(spark, data_dir, "campaigns").select("campaign_id", "unit_cost_usd", "budget_usd")
    return contact_candidates(targets, loads.users_profile_merge(spark, data_dir)).join(costs, "campaign_id")


def within_budget(candidates: DataFrame) -> DataFrame:
    """``candidates`` numbered by descending profit within their campaign, as
    far as its budget goes."""
    ranked = positions_by(candidates, "campaign_id", [F.desc("expected_profit"), F.asc("prospect_id")])
    return ranked.where(F.col("k") * F.col("unit_cost_usd") <= F.col("budget_usd"))


def campaign_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom each campaign should contact, best first; one folder a campaign."""
    columns = ["campaign_id", "k", "prospect_id", "user_id", "expected_profit"]
    listed = within_budget(_candidates(spark, data_dir)).select(*columns)
    path = table_location(spark, "contact_lists", data_dir)
    listed.write.mode("overwrite").partitionBy("campaign_id").parquet(path)
    return spark.read.schema(listed.schema).parquet(path).select(*columns)


def campaign_budget_plan(spark: SparkSession, data_dir: str, budget_usd: float | None = None) -> DataFrame:
    """Whom to contact for which campaign when all share ``budget_usd`` (by
    default a fifth of what all candidates would cost) and nobody is contacted
    twice."""
    require_checkpoint_dir(spark)
    offers = _candidates(spark, data_dir).withColumnRenamed("unit_cost_usd", "cost_usd").drop("budget_usd").checkpoint()
    if budget_usd is None:
        budget_usd = BUDGET_SHARE * (offers.agg(F.sum("cost_usd")).first()[0] or 0.0)
    plan = budget.best_within(offers, "user_id", "prospect_id", budget_usd)
    path = table_location(spark, "contact_plan", data_dir)
    plan.select("prospect_id", "campaign_id", "user_id", "cost_usd", "expected_profit").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def campaign_results(exposures: DataFrame, campaigns: DataFrame, revenue: float | None) -> DataFrame:
    """One row for each campaign that is listed or has exposures: the effect
    with its 95 % confidence interval, the conversions it won at ``revenue``
    each, and what they cost."""
    treated, control = F.col("treatment_exposed") == 1, F.col("treatment_exposed") == 0
    arms = exposures.where("campaign_id is not null").groupBy("campaign_id").agg(
        F.count_if(treated).alias("n_treated"), F.count_if(control).alias("n_control"),
        F.avg(F.when(treated, F.col("conversion"))).alias("p1"), F.avg(F.when(control, F.col("conversion"))).alias("p0"),
        F.sum("spend_usd").alias("spend"),
    )
    found = campaigns.select("campaign_id", "campaign_name", "budget_usd").join(arms, "campaign_id", "full")
    found = difference_with_interval(found.fillna(0, ["n_treated", "n_control", "spend"]), "p1", "p0")
    extra, spend = F.col("extra_conversions"), F.col("spend")
    return found.withColumn("extra_conversions", F.col("effect") * F.col("n_treated")).select(
        "campaign_id", "campaign_name", "n_treated", "n_control", "effect", "ci_low", "ci_high", "extra_conversions", "spend",
        F.when(extra > 0, spend / extra).alias("cost_per_extra"),
        (extra * F.lit(revenue).cast("double") - spend).alias("profit"),
        F.when(F.col("budget_usd") != 0, spend / F.col("budget_usd")).alias("budget_share"),
    )


def campaign_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of every campaign, written and read back."""
    exposures = current(spark, data_dir)
    report = campaign_results(exposures, read_table(spark, data_dir, "campaigns"), cells.revenue_per_conversion(exposures))
    path = table_location(spark, "campaign_results", data_dir)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("campaign_id")


class ReachSummaries:
    """Stored summaries of the users whom each campaign treated on each day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartedTable(spark, path, SUMMARY, "date")

    @property
    def note(self) -> str | None:
        """What the latest renewal noted."""
        return self._table.note

    def renew(self, exposures: DataFrame, dates: list | None = None, note: str | None = None) -> None:
        """Renew the summaries of ``dates`` (by default all that have rows) from
        the current ``exposures``; those of other days stay as they are."""
        day = utc_date("event_time")
        treated = exposures.where("treatment_exposed = 1 and campaign_id is not null")
        if dates is not None:
            treated = treated.where(day.isin(dates))
        summaries = daily_summaries(treated, "campaign_id", day).withColumn("date", F.col("day"))
        self._table.replace(summaries, self._table.values() if dates is None else dates, note)

    def reach(self) -> DataFrame:
        """Users reached on each day, in the 7 and 28 days up to it, and so far."""
        return reach(self._table.read(), (1, 7, 28)).select(
            F.col("group").alias("campaign_id"), F.col("day").alias("event_date"), "n_rows",
            F.col("reach_1").alias("reach_1d"), F.col("reach_7").alias("reach_7d"), F.col("reach_28").alias("reach_28d"), "reach_total",
        )


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reached by each campaign over time. The summaries are renewed if
    the exposures have changed."""
    require_checkpoint_dir(spark)
    summaries = ReachSummaries(spark, table_location(spark, "reach_summaries", data_dir))
    state = input_state(spark, data_dir, "exposures")
    if summaries.note != state:
        summaries.renew(current(spark, data_dir), note=state)
    return summaries.reach().orderBy("campaign_id", "event_date")
