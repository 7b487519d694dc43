"""Where jobs keep what they write: shared locations taken from the session.

* Lineage is cut with ``DataFrame.checkpoint()`` into the cluster's shared
  checkpoint folder (``spark.checkpoint.dir``). When none is configured,
  jobs use ``_checkpoints`` inside the warehouse, which is shared storage as
  well; they never fall back to a machine-local temporary folder.
* Tables a job writes go under ``spark.treatlift.warehouse`` when set, else
  under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.treatlift.warehouse"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the warehouse when
    the session names none."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(conf or os.path.join(warehouse_dir(spark), "_checkpoints"))
        found = spark.sparkContext.getCheckpointDir()
    return found


def warehouse_dir(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def table_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of an output table called ``name``. Tables derived from one
    input folder are kept apart from those of another one (``source``), so
    that incremental tables never mix inputs."""
    root = warehouse_dir(spark)
    if source:
        local = "://" not in source and not source.startswith("file:")
        place = os.path.abspath(source) if local else source.rstrip("/")
        tag = hashlib.sha1(place.encode()).hexdigest()[:10]
        root = os.path.join(root, f"{os.path.basename(os.path.normpath(source))}-{tag}")
    return os.path.join(root, name)
