"""Tables that a job keeps for itself between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from treatlift.session import require_checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder. What is
    written there goes when the session's JVM ends."""
    path = f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(jpath.getParent())
    files.deleteOnExit(jpath)
    return path


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a scratch folder and return the written
    table: later steps read it instead of repeating the work, also after an
    executor is lost. Spark deletes the shuffle files of finished jobs when the
    JVM collects what refers to them, so that is asked for here."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    df.sparkSession._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
