"""Forests fitted and scored by bins, on rows made up for the tests."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from treatlift.operators import bins, models
from treatlift.operators.design import Design, fit_design


@pytest.fixture(scope="module")
def rows(spark):
    """20,000 rows; phones convert more often when treated, null devices count as the baseline."""
    n = F.col("id")
    device = F.when(n % 7 == 0, None).when(n % 3 == 0, "phone").otherwise("desktop")
    treated = (F.floor(n / 2) % 2).cast("int")
    won = (F.pmod(F.xxhash64(n), F.lit(10)) < F.when((n % 3 == 0) & (treated == 1), 6).otherwise(2)).cast("int")
    return spark.range(20_000).select(
        n.alias("exposure_id"), device.alias("device"), (F.pmod(F.hash(n), F.lit(5_000)) / 7).alias("spend"),
        treated.alias("treatment_exposed"), won.alias("conversion"),
    ).checkpoint()


def test_cells_stand_for_their_inputs(spark):
    found = bins.Bins({"a": (1.0, 2.5, 9.0), "b": (0.0,)}, {"c": ("x", "y"), "d": (), "e": ("u", "v", "w")})
    given = [(0.5, 3.0, "y", None, "w"), (1.1, 0.0, None, None, "v"), (99.0, 0.0, "new", None, "u"), (2.5, 0.0, "x", None, None)]
    df = spark.createDataFrame(given, "a double, b double, c string, d string, e string")
    back = [tuple(r) for r in df.select(found.cell().alias("n")).select(*found.inputs("n")).collect()]
    assert back == [(1.0, 0.0, "y", None, "w"), (2.5, 0.0, "x", None, "v"), (9.0, 0.0, "x", None, "u"), (2.5, 0.0, "x", None, "u")]


def test_combinations_are_scored_by_many_tasks(rows):
    design, tasks = fit_design(rows, ("spend",), ("device",)), []

    def score(cells):
        tasks.append(cells.rdd.getNumPartitions())
        return cells.withColumn("score", F.col("spend") * 2)

    found = bins.fit_bins(rows, design, 32)
    scored = bins.with_scores(rows, found, score)
    assert scored.count() == 20_000 and tasks == [8]


def longest_method(df, capsys):
    """Bytes of the longest Java method that Spark makes for ``df``."""
    capsys.readouterr()
    df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))


def test_cells_follow_from_the_edges(spark):
    edges = tuple(k / 3 for k in range(32))
    found = bins.Bins({"a": edges, "b": edges}, {"c": ("x", "y")})
    df = spark.range(500).selectExpr("id / 40 a", "id / 50 b", "'y' c")
    numbers = df.select("a", "b", found.cell().alias("n")).collect()
    assert [r.n for r in numbers] == [
        2 * (32 * sum(r.a > x for x in edges[:-1]) + sum(r.b > x for x in edges[:-1])) + 1 for r in numbers
    ]


def test_a_level_adds_its_coefficient(spark):
    design = Design(("a",), {"c": ("x", "y", "z"), "d": ("u",)})
    logit = models.LinearLogit(0.5, ("a", "c_y", "c_z"), (2.0, 3.0, -4.0))
    df = spark.createDataFrame([(1.0, "x", "u"), (1.0, "y", None), (1.0, "z", "u"), (1.0, "new", "u"), (1.0, None, "u")], "a double, c string, d string")
    found = [row.p for row in models.score(df, logit, design, "p").collect()]
    assert found == pytest.approx([1 / (1 + math.exp(-x)) for x in (2.5, 5.5, -1.5, 2.5, 2.5)])
