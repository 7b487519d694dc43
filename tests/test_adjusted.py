"""Adjusted effects and bands on simulated rows with a known effect; matching and
reach against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from treatlift.operators.matching import matched_effect
from treatlift.plans.campaigns import ReachSummaries

ROWS = "treatment_exposed int, conversion int, propensity_score double"


@pytest.mark.parametrize("digits", [1, 3])  # many equal scores, and few
def test_matching_equals_brute_force(spark, digits):
    rng = np.random.default_rng(digits)
    e = np.round(rng.random(300), digits)
    t, y = (rng.random(300) < e).astype(int), rng.integers(0, 2, 300)
    row = matched_effect(spark.createDataFrame([tuple(x) for x in zip(t.tolist(), y.tolist(), e.tolist())], ROWS)).first()
    gaps = np.abs(e[t == 1][:, None] - e[t == 0])
    rates = [y[t == 0][gap == gap.min()].mean() for gap in gaps]
    assert (row.n_treated, row.n_control) == (t.sum(), 300 - t.sum())
    assert row.rate_matched == pytest.approx(np.mean(rates)) and row.max_gap == pytest.approx(gaps.min(axis=1).max())
    assert row.matched_effect == pytest.approx(y[t == 1].mean() - np.mean(rates))
    assert row.naive_effect == pytest.approx(y[t == 1].mean() - y[t == 0].mean())


def test_matching_without_controls(spark):
    row = matched_effect(spark.createDataFrame([(1, 1, 0.5)], ROWS)).first()
    assert (row.n_treated, row.n_control, row.rate_treated, row.rate_matched, row.max_gap) == (1, 0, 1.0, None, None)


def test_reach_of_any_days_and_renewal_of_some(spark, scratch):
    rng = np.random.default_rng(9)
    start = dt.datetime(2026, 1, 1, 10)
    seen = [("A", int(day), int(user)) for day, user in zip(rng.choice([0, 1, 2, 5, 6, 20, 41], 400), rng.integers(0, 60, 400))] + [("B", 3, 1)]

    def exposures(rows):
        values = [(c, start + dt.timedelta(days=day), user, 1) for c, day, user in rows]
        values += [("A", start, 999, 0), (None, start, 998, 1)]
        return spark.createDataFrame(values, "campaign_id string, event_time timestamp, user_id long, treatment_exposed int")

    def check(table, rows):
        found = {(row.campaign_id, (row.event_date - start.date()).days): row[2:] for row in table.reach().collect()}
        assert len(found) == 42 + 1
        for (campaign, day), (n_rows, *users) in found.items():
            own = [(d, user) for c, d, user in rows if c == campaign]
            assert n_rows == sum(d == day for d, _ in own)
            exact = [len({user for d, user in own if day - n < d <= day}) for n in (1, 7, 28, 100)]
            assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(users, exact)), (day, users, exact)

    table = ReachSummaries(spark, f"{scratch}/reach")
    table.renew(exposures(seen), note="first")
    check(table, seen)
    more = [("A", 5, user) for user in range(100, 140)]
    ignored = [("A", 6, 500)]  # its day isn't renewed
    table.renew(exposures(seen + more + ignored), [start.date() + dt.timedelta(days=5)], "second")
    check(table, seen + more)
