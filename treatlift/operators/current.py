"""Current exposures: the latest record of each exposure, normalised and
validated.

Raw exposures hold re-deliveries (identical copies) and later corrections of
the same ``exposure_id``. The current record is the one with the latest
``ingested_at``; copies share that timestamp and are identical, so any one of
them will do.

Plan shape: ``row_number() OVER (PARTITION BY exposure_id ORDER BY
ingested_at DESC) = 1`` is planned by Spark as a map-side
``WindowGroupLimit`` (top-1 per id inside each input split), one hash
exchange on ``exposure_id``, and a final top-1. Copies of one id therefore
collapse before the shuffle, so even an id repeated across a third of the
input does not land on a single reducer, and only the columns a query uses
are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treatlift.functions.rules import exposure_is_valid, first_failed_rule
from treatlift.functions.text import clean_lower, clean_upper

EXPOSURE_COLUMNS = (
    "exposure_id",
    "user_id",
    "campaign_id",
    "event_time",
    "ingested_at",
    "segment",
    "country",
    "device",
    "channel",
    "prior_visits_30d",
    "prior_spend_180d",
    "treatment_exposed",
    "conversion",
    "impressions",
    "clicks",
    "spend_usd",
    "revenue_usd",
    "landing_url",
)


def latest_per_key(df: DataFrame, key: str, order_col: str, first: bool = False) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_col`` (the
    smallest when ``first``). Rows tied on (key, order_col) must be copies."""
    order = F.col(order_col).asc() if first else F.col(order_col).desc()
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def normalise_exposure_text(df: DataFrame) -> DataFrame:
    """Trim text; campaign and country codes upper-case, categories lower-case;
    blank becomes null. Other columns are left as they are."""
    return df.withColumns(
        {
            "campaign_id": clean_upper("campaign_id"),
            "country": clean_upper("country"),
            "segment": clean_lower("segment"),
            "device": clean_lower("device"),
            "channel": clean_lower("channel"),
        }
    )


def latest_exposure_records(raw: DataFrame) -> DataFrame:
    """Latest record of every exposure id, validity not applied, text as stored."""
    return latest_per_key(raw, "exposure_id", "ingested_at")


def current_exposures(raw: DataFrame) -> DataFrame:
    """Latest record per exposure id, kept only when valid, text normalised."""
    return normalise_exposure_text(latest_exposure_records(raw).filter(exposure_is_valid()))


def rejected_exposures(raw: DataFrame) -> DataFrame:
    """Exposure ids whose latest record fails validation, with the first
    failing rule as ``reason``."""
    latest = latest_exposure_records(raw)
    return (
        latest.withColumn("reason", first_failed_rule())
        .filter(F.col("reason").isNotNull())
        .select("exposure_id", "ingested_at", "reason")
    )
