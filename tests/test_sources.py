"""Checked reading of the campaign tables and text normalisation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from treatlift.functions.text import clean_lower, clean_upper
from treatlift.plans import reports, scoring
from treatlift.sources.tables import SchemaMismatch, read_source, read_table


def test_read_table_projects_declared_columns(spark):
    df = read_table(spark, data_dir("sf0.001"), "exposures")
    assert df.columns[:3] == ["exposure_id", "user_id", "campaign_id"]
    assert dict(df.dtypes)["event_time"] == "timestamp"


def test_wrong_stored_type_is_rejected(spark, scratch):
    path = os.path.join(scratch, "bad_campaigns.parquet")
    read_table(spark, data_dir("sf0.001"), "campaigns").withColumn(
        "unit_cost_usd", F.col("unit_cost_usd").cast("string")
    ).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, "campaigns")


def test_csv_and_json_round_trip(spark, scratch):
    src = read_table(spark, data_dir("sf0.001"), "campaigns")
    for fmt in ("csv", "json"):
        path = os.path.join(scratch, f"campaigns_{fmt}")
        writer = src.write.mode("overwrite")
        (writer.option("header", "true").csv(path) if fmt == "csv" else writer.json(path))
        back = read_source(spark, path, "campaigns", fmt)
        assert sorted(back.collect()) == sorted(src.collect())


def test_text_normalisation(spark):
    # Made-up values with case and space variants.
    df = spark.createDataFrame([(" New  ",), ("VIP",), ("   ",), (None,)], "s string")
    got = [tuple(r) for r in df.select(clean_lower("s"), clean_upper("s")).collect()]
    assert got == [("new", "NEW"), ("vip", "VIP"), (None, None), (None, None)]


def test_kept_rows_are_stored_by_column(spark):
    for rows in (scoring.model_rows, reports.current_once):
        assert rows(spark, data_dir("sf0.001")).inputFiles()  # so that a step reads the columns it needs
