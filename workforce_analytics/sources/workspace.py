"""Where jobs keep staged tables and checkpoints: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When the
    session names none, a folder under the warehouse directory is used and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's staged data."""
    return f"{checkpoint_root(spark)}/workforce/{purpose}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database stored under the checkpoint root and return its name."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = work_path(spark, "db-" + name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
