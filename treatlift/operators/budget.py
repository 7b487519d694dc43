"""The most profitable choice of offers within one budget, one for each user.

At a price for money, every user's best offer is the one with the largest
``profit - price * cost``, or none if nothing is above zero. A higher price makes
users choose cheaper offers or none, so the total cost falls. The search narrows
the price until the budget is just kept. What is left of it goes to users whose
choice changes between the last two prices, in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treatlift.operators.ranking import global_running

#: Prices tried in one pass, and how close two prices get.
PRICES, CLOSE = 24, 1e-12
#: Costs are added as whole millionths, so that sums are exact in any order.
UNIT = 1_000_000


def _choice(price: Column) -> Column:
    """The offer a user takes at ``price``; of equally good ones the cheapest."""
    worth = F.transform("offers", lambda x: F.struct(
        (x["expected_profit"] - price * x["cost_usd"]).alias("gain"), (-x["cost"]).alias("saving"), x.alias("offer")
    ))
    best = F.array_max(worth)
    return F.when(best["gain"] > 0, best["offer"])


def _cost(choice: Column) -> Column:
    return F.coalesce(choice["cost"], F.lit(0))


def best_within(offers: DataFrame, user: str, key: str, budget: float) -> DataFrame:
    """The rows of ``offers`` (with ``cost_usd`` and ``expected_profit``, both
    without nulls) to take so that no ``user`` has two, their cost stays within
    ``budget`` and their profit is the highest possible, less at most that of
    one offer. ``key`` is unique. Offers without profit are never taken. A user
    has at most one offer from each campaign, so a handful."""
    names = offers.columns
    units = offers.where("expected_profit > 0").withColumn("cost", F.ceil(F.col("cost_usd") * UNIT).cast("long"))
    offer = F.struct("expected_profit", "cost_usd", "cost", key, *(c for c in names if c not in ("expected_profit", "cost_usd", key, user)))
    users = units.groupBy(user).agg(F.collect_list(offer).alias("offers")).checkpoint()
    money = int(budget * UNIT)

    top = units.where("cost > 0").agg(F.max(F.col("expected_profit") / F.col("cost_usd"))).first()[0] or 0.0
    low, high = 0.0, 2 * top + 1.0  # everyone takes the most profitable offer; nobody takes one that costs
    if (users.agg(F.sum(_cost(_choice(F.lit(0.0))))).first()[0] or 0) <= money:
        high = low
    while high - low > CLOSE * (1 + high):
        prices = [low + (high - low) * k / (PRICES + 1) for k in range(1, PRICES + 1)]
        totals = users.agg(*(F.sum(_cost(_choice(F.lit(price)))) for price in prices)).first()
        fits = [price for price, total in zip(prices, totals) if total <= money]
        above = [price for price, total in zip(prices, totals) if total > money]
        if (fits and fits[0] >= high) or (above and above[-1] <= low):
            break  # as close as floating point goes
        low, high = max([low, *above]), min([high, *fits])

    chosen = users.select(user, _choice(F.lit(high)).alias("kept"), _choice(F.lit(low)).alias("wanted"))
    chosen = chosen.withColumn("more", _cost(F.col("wanted")) - _cost(F.col("kept"))).checkpoint()
    left = money - (chosen.agg(F.sum(_cost(F.col("kept")))).first()[0] or 0)
    open_choices = chosen.where("more > 0").select(user, "wanted", "kept", "more", F.col(f"wanted.{key}").alias("_key"))
    ranked = global_running(open_choices, [F.asc("more"), F.asc("_key")], ["more"])
    upgraded = ranked.select(user, F.when(F.col("cum_more") <= left, F.col("wanted")).otherwise(F.col("kept")).alias("offer"))
    settled = chosen.where("more <= 0").select(user, F.col("kept").alias("offer"))
    return settled.unionByName(upgraded).where("offer is not null").select(user, "offer.*").select(*names)
