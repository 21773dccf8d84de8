"""Reading the workforce source: a catalog table, a SQL query, or Parquet files by path."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables of the HR gold layer.
WORKFORCE_TABLE = "fact_workforce_snapshot"
COMPENSATION_TABLE = "fact_compensation_snapshot"
EMPLOYEE_TABLE = "dim_employee"
JOB_TABLE = "dim_job"
SEPARATIONS_TABLE = "separations"


def read_table(spark: SparkSession, table_name: str) -> DataFrame:
    """All rows and columns of a catalog table or view; a missing table is an error naming it."""
    try:
        return spark.table(table_name)
    except AnalysisException as err:
        raise ValueError(f"source table {table_name!r} does not exist") from err


def load_source(spark: SparkSession, source: Mapping[str, Any]) -> DataFrame:
    """The run's source: a non-empty ``sql_query`` wins, otherwise ``gold_hr_table`` is read."""
    query = source.get("sql_query")
    if query and str(query).strip():
        return spark.sql(str(query))
    table = source.get("gold_hr_table")
    if not table:
        raise ValueError("source needs a non-empty sql_query or a gold_hr_table")
    return read_table(spark, str(table))


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> None:
    """Expose Parquet tables under ``data_dir`` as temporary views named after them."""
    for name in names:
        read_parquet_table(spark, data_dir, name).createOrReplaceTempView(name)
