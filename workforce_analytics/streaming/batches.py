"""Parquet folders with one partition per micro-batch.

A batch that is run again after a crash replaces its own partition, so no row is lost or doubled.  Every
record is stored once; readers pick the latest one of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "_batch_id"


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Make ``batch`` the content of its partition."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, in the columns of ``schema``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(path).drop(BATCH)


def create_folder(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Let readers find a folder before its first batch; changes nothing in one that exists."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
