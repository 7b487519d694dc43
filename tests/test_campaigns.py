"""Campaign results and contact lists against SQL; the shared budget against all
possible plans."""

from __future__ import annotations

import itertools
import random

import pytest

from compare import assert_same_rows, data_dir
from treatlift.operators.budget import best_within
from treatlift.plans import campaigns, campaigns_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_and_contact_lists_match_sql(spark, folder):
    where = data_dir(folder)
    assert_same_rows(campaigns.campaign_results_report(spark, where), campaigns_sql.CAMPAIGN_RESULTS_REPORT_SQL, where, ordered=True)
    assert_same_rows(campaigns.campaign_contact_list(spark, where), campaigns_sql.CAMPAIGN_CONTACT_LIST_SQL, where)


def test_results_of_campaigns_without_rows_or_entry(spark):
    exposures = spark.createDataFrame(
        [("A", 1, 1, 2.0), ("A", 1, 0, 1.0), ("A", 0, 0, 0.0), ("X", 1, 1, 4.0), (None, 1, 1, 9.0)],
        "campaign_id string, treatment_exposed int, conversion int, spend_usd double",
    )
    listed = spark.createDataFrame([("A", "a", 0.0), ("B", "b", 10.0)], "campaign_id string, campaign_name string, budget_usd double")
    found = {row.campaign_id: row for row in campaigns.campaign_results(exposures, listed, 50.0).collect()}
    assert set(found) == {"A", "B", "X"}
    assert (found["A"].effect, found["A"].extra_conversions, found["A"].cost_per_extra) == (0.5, 1.0, 3.0)
    assert found["A"].profit == 47.0 and found["A"].budget_share is None
    assert (found["B"].n_treated, found["B"].spend, found["B"].effect, found["B"].budget_share) == (0, 0.0, None, 0.0)
    assert (found["X"].n_control, found["X"].effect, found["X"].ci_low, found["X"].campaign_name) == (0, None, None, None)


def test_lists_with_one_campaign_that_holds_most_rows(spark):
    sizes = {"big": 5000, "small": 3, "none": 4}
    rows = [(c, i, i % 7 / 2, 0.5, {"big": 2000.0, "small": 10.0, "none": 0.4}[c]) for c, n in sizes.items() for i in range(n)]
    schema = "campaign_id string, prospect_id long, expected_profit double, unit_cost_usd double, budget_usd double"
    found = campaigns.within_budget(spark.createDataFrame(rows, schema)).collect()
    for name, n in {"big": 4000, "small": 3, "none": 0}.items():
        own = sorted((row.k, row.prospect_id) for row in found if row.campaign_id == name)
        best = sorted(range(sizes[name]), key=lambda i: (-(i % 7), i))[:n]
        assert own == list(enumerate(best, 1))


@pytest.mark.parametrize("seed", range(4))
def test_shared_budget_is_close_to_the_best_plan(spark, seed):
    rng = random.Random(seed)
    offers = [
        (10 * user + k, user, f"C{k}", rng.choice([0.0, 0.2, 0.5, 1.0]), rng.choice([0.0, 0.5, 1.0, 1.5, 4.0]))
        for user in range(7) for k in range(rng.randint(1, 3))
    ]
    budget = rng.choice([0.9, 1.7, 3.0, 100.0])
    schema = "prospect_id long, user_id long, campaign_id string, cost_usd double, expected_profit double"
    plan = best_within(spark.createDataFrame(offers, schema), "user_id", "prospect_id", budget).collect()
    choices = [[None, *(offer for offer in offers if offer[1] == user)] for user in range(7)]
    plans = ([offer for offer in taken if offer] for taken in itertools.product(*choices))
    best = max(sum(offer[4] for offer in taken) for taken in plans if sum(offer[3] for offer in taken) <= budget + 1e-9)
    assert len({row.user_id for row in plan}) == len(plan) and {tuple(row) for row in plan} <= set(offers)
    assert sum(row.cost_usd for row in plan) <= budget + 1e-9
    assert sum(row.expected_profit for row in plan) >= best - max(offer[4] for offer in offers)


def test_ties_leave_no_budget_unspent(spark):
    offers = spark.createDataFrame([(i, i, 0.5, 2.0) for i in range(100)], "prospect_id long, user_id long, cost_usd double, expected_profit double")
    assert best_within(offers, "user_id", "prospect_id", 20.2).count() == 40
    assert best_within(offers, "user_id", "prospect_id", 0.0).count() == 0
    assert best_within(offers.limit(0), "user_id", "prospect_id", 5.0).count() == 0
