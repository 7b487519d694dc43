"""Distinct users over any range of days, from one small summary a day.

The users of a group and day are kept as a HyperLogLog sketch. Sketches can be
united, and a user in several of them counts once. A range of days is covered by
two overlapping spans whose length is a power of two, so few unions answer it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Log2 of a sketch's registers: a standard error of 0.8 %, and 16 KB at most.
REGISTERS = 14

SUMMARY = T.StructType([
    T.StructField("group", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_rows", T.LongType()), T.StructField("users", T.BinaryType()),
])


def daily_summaries(rows: DataFrame, group: str, day: Column, user: str = "user_id") -> DataFrame:
    """``group, day, n_rows, users`` of ``rows``: a row for each group and day."""
    return rows.groupBy(F.col(group).alias("group"), day.alias("day")).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg(user, REGISTERS).alias("users")
    )


def _both(one: str, other: str) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def _spans(days: DataFrame, length: int, step: int) -> DataFrame:
    """The spans of ``length`` days that end on each day, united with those
    ``step`` days before."""
    earlier = days.select("group", F.date_add("day", step).alias("day"), F.col(f"s{length}").alias("earlier"))
    return days.join(earlier, ["group", "day"], "left").withColumn("united", _both(f"s{length}", "earlier")).drop("earlier")


def reach(summaries: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """``group, day, n_rows, reach_<n>, ..., reach_total`` for each day from a
    group's first to its last: distinct users of the last n days and of all so
    far. There is a row for each group and day, not for each user, so what is
    joined here is small."""
    bounds = summaries.groupBy("group").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = bounds.select("group", F.explode(F.sequence("first", "last")).alias("day")).join(summaries, ["group", "day"], "left")
    days = days.withColumn("n_rows", F.coalesce("n_rows", F.lit(0))).withColumnRenamed("users", "s1").checkpoint()
    most = days.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    length = 1
    while True:
        for n in lengths:
            if length <= n < 2 * length:
                days = _spans(days, length, n - length).withColumnRenamed("united", f"reach_{n}")
        if length >= max(most, *lengths):
            break
        days = _spans(days, length, length).withColumnRenamed("united", f"s{2 * length}").drop(f"s{length}").checkpoint()
        length *= 2

    def users(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))

    counts = [users(f"reach_{n}").alias(f"reach_{n}") for n in lengths]
    return days.select("group", "day", "n_rows", *counts, users(f"s{length}").alias("reach_total"))
