"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are looked up by broadcast, and how often a key has to occur for it.
COMMON, OFTEN = 10_000, 1_000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, whose ``keys`` are unique; null
    where it has none.

    The keys that most rows ask for are counted first and their entries (at
    most 10,000, also those that ``table`` lacks) are broadcast. The remaining
    rows are joined by hash. ``rows`` is read twice and should be a written
    table."""
    asked = rows.groupBy(keys).agg(F.count("*").alias("_n")).where(F.col("_n") > OFTEN)
    common = asked.orderBy(F.desc("_n"), *keys).limit(COMMON)
    common = common.join(table, keys, "left").drop("_n").withColumn("_common", F.lit(True))
    marked = rows.join(F.broadcast(common), keys, "left")
    rare = marked.where("_common is null").select(rows.columns).join(table, keys, "left")
    return marked.where("_common").drop("_common").unionByName(rare)
