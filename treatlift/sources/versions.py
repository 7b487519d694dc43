"""Tables that are replaced whole, without a moment in which they are gone.

Each replacement is a new folder ``version=N`` beside the earlier ones. A
version counts once Spark has marked it complete, so a write that was cut off
leaves the version before it in force, and the next run writes the table anew.
Earlier versions stay as they are.

A version may name the state of the input that it was made from. A reader who
asks for another state gets none, and makes the table anew.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from treatlift.sources.files import read_line, write_line

_VERSION = re.compile(r"version=(\d+)$")
_MADE_FROM = "_made_from"  # readers of Parquet skip names with an underscore


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of every version under ``path``, and whether it is complete."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    found = {}
    for entry in files.listStatus(root):
        if match := _VERSION.search(entry.getPath().getName()):
            found[int(match[1])] = files.exists(jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS"))
    return found


def read_latest(spark: SparkSession, path: str, state: str | None = None) -> DataFrame | None:
    """The latest complete version of the table, or None if there is none, or
    none made from the input ``state``."""
    complete = [number for number, done in _versions(spark, path).items() if done]
    if not complete:
        return None
    folder = f"{path}/version={max(complete)}"
    if state is not None and read_line(spark, f"{folder}/{_MADE_FROM}") != state:
        return None
    return spark.read.parquet(folder)


def write_next(df: DataFrame, path: str, state: str | None = None) -> DataFrame:
    """Write ``df``, which may read the table itself, as its next version, made
    from the input ``state``, and return that."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    folder = f"{path}/version={number}"
    df.write.parquet(folder)
    if state is not None:
        write_line(df.sparkSession, f"{folder}/{_MADE_FROM}", state)
    return df.sparkSession.read.parquet(folder)
