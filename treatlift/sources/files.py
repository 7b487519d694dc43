"""Small files beside the tables, on whatever file system holds them."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of ``path``, and ``path`` on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a file of one line. It appears under its name only when complete,
    and replaces an earlier one."""
    files, target = hadoop_path(spark, path)
    _, draft = hadoop_path(spark, f"{path}.draft")
    out = files.create(draft, True)
    out.write(bytearray(line.encode()))
    out.close()
    if files.exists(target):
        files.delete(target, False)
    files.rename(draft, target)


def read_line(spark: SparkSession, path: str) -> str | None:
    """The line in such a file, or None if there is none. After a stop between
    its removal and its replacement the draft, which is complete, counts."""
    for name in (path, f"{path}.draft"):
        files, target = hadoop_path(spark, name)
        if files.exists(target):
            stream = files.open(target)
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
    return None


def exists(spark: SparkSession, path: str) -> bool:
    files, target = hadoop_path(spark, path)
    return files.exists(target)
