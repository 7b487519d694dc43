"""Explicit schemas of the campaign tables and a checked Parquet reader.

Every job reads its inputs through :func:`read_table`, which compares the
file schema with the declared one before any data is scanned (only Parquet
footers are touched), then projects the declared columns in declared order.
Column pruning and filter pushdown still reach the scan, because the
projection is a plain ``select`` that Catalyst folds into the file source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from treatlift.sources.files import hadoop_path

EXPOSURES = T.StructType(
    [
        T.StructField("exposure_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("prior_visits_30d", T.IntegerType()),
        T.StructField("prior_spend_180d", T.DoubleType()),
        T.StructField("treatment_exposed", T.IntegerType()),
        T.StructField("conversion", T.IntegerType()),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("spend_usd", T.DoubleType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("landing_url", T.StringType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("objective", T.StringType()),
        T.StructField("start_at", T.TimestampType()),
        T.StructField("end_at", T.TimestampType()),
        T.StructField("unit_cost_usd", T.DoubleType()),
        T.StructField("budget_usd", T.DoubleType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("segment", T.StringType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("email_opt_out", T.BooleanType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PROFILE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("email_opt_out", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PROSPECTS = T.StructType(
    [
        T.StructField("prospect_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("prior_visits_30d", T.IntegerType()),
        T.StructField("prior_spend_180d", T.DoubleType()),
    ]
)

SCHEMAS = {
    "exposures": EXPOSURES,
    "campaigns": CAMPAIGNS,
    "users": USERS,
    "profile_updates": PROFILE_UPDATES,
    "prospects": PROSPECTS,
}


class SchemaMismatch(ValueError):
    """The stored schema of an input does not match its declaration."""


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with exactly the declared type (extra stored columns are allowed)."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def input_state(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A line that changes whenever files of the named tables do: their number,
    their size and the time of the latest change."""
    found = []
    for name in names:
        files, path = hadoop_path(spark, table_path(data_dir, name))
        size, status = files.getContentSummary(path), files.getFileStatus(path)
        parts = files.listStatus(path) if status.isDirectory() else [status]
        latest = max((part.getModificationTime() for part in parts), default=0)
        found.append(f"{name}:{size.getFileCount()}:{size.getLength()}:{latest}")
    return " ".join(found)


def read_checked(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read Parquet at ``path``, check it against ``schema``, return the
    declared columns in declared order."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the campaign tables (``exposures``, ``campaigns``, ``users``,
    ``profile_updates``, ``prospects``) from ``data_dir``."""
    return read_checked(spark, table_path(data_dir, name), SCHEMAS[name], name)


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a campaign table stored as Parquet, CSV (with a header) or JSON
    lines, always with the declared schema (never inferred)."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return read_checked(spark, path, schema, name)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}: use parquet, csv or json")
