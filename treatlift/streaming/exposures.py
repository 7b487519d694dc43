"""Streaming loads of exposure records.

Every job is a Structured Streaming query over a file source of raw
exposure records, with a ``foreachBatch`` sink and a checkpoint folder that
records progress. The sinks are idempotent per micro-batch: replaying a
batch after a failure writes exactly what it wrote the first time, so a
restart neither loses nor doubles anything. Later corrections of one
exposure replace earlier ones whatever their lateness: there is no
watermark on the clean table, only the tombstone rule of
:mod:`treatlift.operators.loads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from treatlift.functions.rules import valid_binary
from treatlift.functions.text import utc_date
from treatlift.operators import loads
from treatlift.operators.current import latest_per_key
from treatlift.sources.files import exists
from treatlift.sources.tables import EXPOSURES

DAY_MICROS = 86_400_000_000
CLOSE_AFTER_HOURS = 48
#: What the live rates keep of an exposure.
RATE_COLUMNS = ("exposure_id", "event_time", "ingested_at", "campaign_id", "treatment_exposed", "conversion")


def exposure_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw exposure records arriving as Parquet files in ``landing_dir``,
    oldest file first, with the declared schema."""
    return (
        spark.readStream.schema(EXPOSURES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(*EXPOSURES.names)
    )


def merge_records(records: DataFrame, stored: loads.StoredExposures) -> DataFrame:
    """Merge raw records into the stored exposure table (latest record per
    id, tombstones kept); returns the incoming latest records."""
    incoming = loads.latest_with_reason(records, stored.columns).checkpoint(eager=True)
    stored.merge(incoming)
    return incoming


def start_clean_load(stream: DataFrame, stored_path: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the stored clean table by exposure_id and
    write its invalid latest records to the quarantine table (one folder per
    batch, overwritten on replay)."""
    stored = loads.StoredExposures(stream.sparkSession, stored_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = merge_records(batch, stored)
        (
            loads.quarantine_view(incoming)
            .write.mode("overwrite")
            .parquet(f"{quarantine_path}/batch_id={batch_id}")
        )

    w = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def arm_rates(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("campaign_id", "treatment_exposed")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("conversion").cast("long")).alias("conversions"),
            F.avg("conversion").alias("conversion_rate"),
        )
        .orderBy("campaign_id", "treatment_exposed")
    )


def start_live_rates(stream: DataFrame, stored_path: str, rates_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the current record of every exposure, as far as the rates need it,
    and, after each micro-batch, rewrite the per campaign and arm conversion table from it.
    The table is a function of the stored records, so replays and
    corrections can never double count."""
    stored = loads.StoredExposures(stream.sparkSession, stored_path, RATE_COLUMNS)

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_records(batch, stored)
        rates = arm_rates(stored.read().filter(F.col("reason").isNull()))
        rates.coalesce(1).write.mode("overwrite").parquet(rates_path)

    w = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _first_records(batch: DataFrame) -> DataFrame:
    first = latest_per_key(
        batch.select("exposure_id", "event_time", "ingested_at", "treatment_exposed", "conversion"),
        "exposure_id", "ingested_at", first=True,
    )
    deadline = F.unix_micros(F.col("event_time")) - F.pmod(F.unix_micros(F.col("event_time")), F.lit(DAY_MICROS)) \
        + F.lit(DAY_MICROS + CLOSE_AFTER_HOURS * 3_600_000_000)
    return first.select(
        "exposure_id",
        utc_date("event_time").alias("event_date"),
        "ingested_at",
        "treatment_exposed",
        "conversion",
        (valid_binary("treatment_exposed") & valid_binary("conversion")).alias("valid"),
        (F.unix_micros("ingested_at") <= deadline).alias("on_time"),
    )


def daily_counts(first: DataFrame) -> DataFrame:
    """Per event date and arm of valid first records: counted rows and
    conversions, and first records dropped for arriving late."""
    v = first.filter(F.col("valid"))
    return v.groupBy("event_date", "treatment_exposed").agg(
        F.count(F.when(F.col("on_time"), 1)).alias("n_rows"),
        F.sum(F.when(F.col("on_time"), F.col("conversion").cast("long")).otherwise(F.lit(0))).alias("conversions"),
        F.count(F.when(~F.col("on_time"), 1)).alias("n_dropped_late"),
    )


def close_days(spark: SparkSession, first_path: str, out_path: str, watermark_micros: int | None) -> None:
    """Write the row of every day whose window closed before the watermark
    and that has not been written yet."""
    if watermark_micros is None or not exists(spark, first_path):
        return
    first = spark.read.parquet(first_path)
    written = set()
    if exists(spark, out_path):
        written = {r[0] for r in spark.read.parquet(out_path).select("event_date").distinct().collect()}
    close_at = F.unix_date(F.col("event_date")).cast("long") * F.lit(DAY_MICROS) + F.lit(
        DAY_MICROS + CLOSE_AFTER_HOURS * 3_600_000_000
    )
    open_days = first.select("event_date").distinct().filter(close_at < F.lit(watermark_micros))
    days = [d for d in (r[0] for r in open_days.collect()) if d not in written]
    if not days:
        return
    rows = daily_counts(first.filter(F.col("event_date").isin(days)))
    rows.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "event_date"
    ).parquet(out_path)


def start_daily_counts(stream: DataFrame, first_path: str, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Daily treated and control counts by event date. The first record of
    an exposure counts when it arrives within two days after its event date
    ends; each day's row is written once, when the ingestion watermark (the
    latest arrival seen) passes that point. First records are kept per
    batch (one folder per batch id, overwritten on replay)."""
    spark = stream.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        new = _first_records(batch)
        if exists(spark, first_path):
            seen = spark.read.parquet(first_path).filter(F.col("batch_id") != batch_id).select("exposure_id")
            new = new.join(seen, "exposure_id", "left_anti")
        new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(first_path)
        mark = spark.read.parquet(first_path).agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        close_days(spark, first_path, out_path, mark)

    w = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def final_daily_counts(spark: SparkSession, first_path: str) -> DataFrame:
    """The daily rows of all input so far, from the kept first records: those
    of closed days as they were written, those of days that are still open as
    they stand, and late drops also for an arm whose day closed without it.
    Nothing is closed by reading, so a later run goes on counting."""
    return daily_counts(spark.read.parquet(first_path)).orderBy("event_date", "treatment_exposed")
