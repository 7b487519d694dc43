"""Restarts, cell scores and the jobs on the scored table, on small rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from treatlift.operators import cells
from treatlift.session import table_location
from treatlift.sources.versions import read_latest, write_next
from treatlift.streaming import exposures as streams

ROWS = "exposure_id long, treatment_exposed int, conversion int, score double, propensity_score double"


@pytest.fixture(scope="module")
def ranked(spark):
    # (id, arm, outcome, score, chance of treatment)
    rows = [(1, 1, 1, 0.9, 0.5), (2, 0, 0, 0.8, 0.5), (3, 0, 1, 0.7, 0.2), (4, 1, 0, 0.1, 0.999)]
    return spark.createDataFrame(rows, ROWS)


def test_cell_scores_join_without_moving_the_rows(spark):
    rows = spark.range(2000).select(
        F.col("id").alias("exposure_id"), (F.col("id") % 2).cast("int").alias("treatment_exposed"),
        (F.col("id") % 3 == 0).cast("int").alias("conversion"),
        F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("channel"),
        F.when(F.col("id") % 5 < 3, "x").otherwise("y").alias("device"),
    )
    table = cells.cell_effects(rows, cells.UPLIFT_CELL)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = cells.with_cell_score(rows, table, cells.UPLIFT_CELL, "u_score")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    scores = [row.u_score for row in joined.collect() if row.u_score is not None]
    for q in (0.0, 0.3, 0.75, 1.0):
        assert cells.score_quantile(table, q) == pytest.approx(np.quantile(scores, q))
    assert cells.score_quantile(table.limit(0), 0.5) is None


def test_a_write_cut_off_leaves_the_version_before(spark, scratch):
    path = f"{scratch}/versions"
    assert read_latest(spark, path) is None
    write_next(spark.range(3), path)
    os.makedirs(f"{path}/version=2")  # what a stopped write leaves
    assert read_latest(spark, path).count() == 3
    write_next(read_latest(spark, path).union(spark.range(2)), path)
    assert read_latest(spark, path).count() == 5


def test_one_location_from_any_folder(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    first = table_location(spark, "t", "hdfs://store/data")
    monkeypatch.chdir("/")
    assert table_location(spark, "t", "hdfs://store/data") == first


def test_daily_counts_go_on_after_a_stop(spark, scratch):
    day, late = dt.datetime(2026, 1, 5, 12), dt.datetime(2026, 1, 20)
    one = [(1, day, day, 1, 1)]
    two = [(2, day, day + dt.timedelta(hours=2), 1, 0), (3, day, late, 0, 1)]
    kinds = "exposure_id long, event_time timestamp, ingested_at timestamp, treatment_exposed int, conversion int"
    landing, first, out, checkpoint = (f"{scratch}/days/{name}" for name in ("in", "first", "out", "checkpoint"))
    for rows in (one, two):
        spark.createDataFrame(rows, kinds).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(kinds).parquet(landing)
        streams.start_daily_counts(stream, first, out, checkpoint).awaitTermination()
        result = streams.final_daily_counts(spark, first).collect()
    assert [(row.treatment_exposed, row.n_rows, row.conversions, row.n_dropped_late) for row in result] == [
        (0, 0, 0, 1), (1, 2, 1, 0)
    ]
