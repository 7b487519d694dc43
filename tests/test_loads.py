"""Load jobs and validation reports agree with reference SQL; the daily
incremental merge and reruns end in the same table as the batch load."""

from __future__ import annotations

import datetime as dt

import pytest
from treatlift.sources.tables import EXPOSURES
from treatlift.streaming import exposures as streams


def test_live_rates_store_only_what_they_need(spark, scratch):
    day, where = dt.datetime(2026, 1, 5, 12), f"{scratch}/live"
    # Made-up arrivals: the second file corrects exposure 1 and makes exposure 2 invalid by a column that isn't stored.
    for hour, rows in enumerate([((1, 0, 3), (2, 1, 3), (3, 0, 3)), ((1, 1, 3), (2, 1, -1))]):
        values = [dict.fromkeys(EXPOSURES.names) | dict(exposure_id=i, campaign_id=" c1", event_time=day, ingested_at=day + dt.timedelta(hours=hour),
                  treatment_exposed=1, conversion=y, prior_visits_30d=visits, landing_url="https://shop.example/") for i, y, visits in rows]
        spark.createDataFrame(values, EXPOSURES).coalesce(1).write.mode("append").parquet(f"{where}/in")
        stream = streams.exposure_stream(spark, f"{where}/in")
        streams.start_live_rates(stream, f"{where}/stored", f"{where}/rates", f"{where}/progress").awaitTermination()
    assert [tuple(row) for row in spark.read.parquet(f"{where}/rates").collect()] == [("C1", 1, 2, 1, 0.5)]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{where}/stored/records")
    assert set(stored.columns) == {"exposure_id", "event_time", "ingested_at", "campaign_id", "treatment_exposed", "conversion", "reason"}
