"""Streaming merge of the profile change feed into the user table.

Each micro-batch of changes is kept in a change log (one folder per batch
id, overwritten on replay), and the users touched by the batch are
recomputed from the snapshot and their whole logged history, so changes
arriving out of order, twice, or after a restart land exactly where a batch
merge of the whole feed puts them. Untouched users are copied as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from treatlift.operators.profiles import USER_COLUMNS, apply_changes
from treatlift.sources.tables import PROFILE_UPDATES
from treatlift.sources.versions import read_latest, write_next


def change_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(PROFILE_UPDATES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(*PROFILE_UPDATES.names)
    )


def start_profile_merge(stream: DataFrame, snapshot: DataFrame, log_path: str, target_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of changes into the user table at
    ``target_path``, starting from ``snapshot``."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(log_path)
        log = spark.read.parquet(log_path).drop("batch_id")
        touched = batch.select("user_id").distinct()
        history = log.join(touched, "user_id", "left_semi")
        base = snapshot.join(touched, "user_id", "left_semi")
        redone = apply_changes(base, history)
        merged = read_latest(spark, target_path)
        # Users already merged keep their row unless this batch touches them.
        kept = None if merged is None else merged.join(touched, "user_id", "left_anti")
        if kept is None:
            untouched = apply_changes(snapshot.join(touched, "user_id", "left_anti"), log.limit(0))
            result = untouched.unionByName(redone)
        else:
            result = kept.select(*USER_COLUMNS).unionByName(redone)
        write_next(result, target_path)

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
