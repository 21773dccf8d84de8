"""Ready-to-run jobs that read the HR gold tables from a folder of Parquet files and write
their results to tables in a fresh database under the session's shared checkpoint folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from workforce_analytics.functions.columns import GOLD_BINDING, SNAPSHOT_BINDING, ColumnBinding
from workforce_analytics.operators import model, scores
from workforce_analytics.plans import erasure, scoring_run
from workforce_analytics.plans.profile import OUTPUT_KEYS, Profile
from workforce_analytics.sources import curate, sinks, star, tables
from workforce_analytics.sources.workspace import scratch_database, work_path
from workforce_analytics.streaming import missing_employees, separations_stream, snapshot_ingest

GOLD_TABLES = (
    tables.WORKFORCE_TABLE,
    tables.COMPENSATION_TABLE,
    tables.EMPLOYEE_TABLE,
    tables.JOB_TABLE,
)


def scoring_profile(
    database: str,
    source: dict[str, Any],
    binding: ColumnBinding,
    write_mode: str = "overwrite",
    run_log: dict[str, Any] | None = None,
) -> Profile:
    """A profile writing the seven results and the run log into ``database``."""
    outputs = {key: f"{database}.{key.removesuffix('_table')}" for key in OUTPUT_KEYS}
    log = {"table": f"{database}.run_log", **(run_log or {})}
    return Profile.from_mapping(
        {
            "source": source,
            "outputs": outputs,
            "write_mode": write_mode,
            "column_mappings": dict(binding.mapping),
            "run_log": log,
        }
    )


def _workforce_profile(spark: SparkSession, data_dir: str, **log: Any) -> Profile:
    tables.register_tables(spark, data_dir, (tables.WORKFORCE_TABLE,))
    database = scratch_database(spark, "workforce_run")
    return scoring_profile(database, {"gold_hr_table": tables.WORKFORCE_TABLE}, GOLD_BINDING, run_log=log or None)


def workforce_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the workforce fact by its own column names and report the eight row counts."""
    profile = _workforce_profile(spark, data_dir)
    return scoring_run.metrics_frame(spark, scoring_run.run_scoring(spark, profile))


def star_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flattened star schema (a SQL source) and report the eight row counts."""
    tables.register_tables(spark, data_dir, GOLD_TABLES)
    database = scratch_database(spark, "star_run")
    source = {"gold_hr_table": tables.WORKFORCE_TABLE, "sql_query": star.star_snapshot_query()}
    profile = scoring_profile(database, source, SNAPSHOT_BINDING)
    return scoring_run.metrics_frame(spark, scoring_run.run_scoring(spark, profile))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log table after one daily run tagged for the HR domain."""
    profile = _workforce_profile(spark, data_dir, run_name="daily-scoring", tags={"domain": "hr"})
    scoring_run.run_scoring(spark, profile)
    return spark.table(profile.run_log.table)


def output_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven tables written by a daily run."""
    profile = _workforce_profile(spark, data_dir)
    scoring_run.run_scoring(spark, profile)
    return scoring_run.output_row_counts(spark, profile)


def output_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first rows of the written attrition table in a fixed order."""
    database = scratch_database(spark, "preview")
    target = f"{database}.attrition"
    sinks.write_table(scores.attrition_risk(tables.read_parquet_table(spark, data_dir, tables.WORKFORCE_TABLE)), target)
    return scoring_run.preview(spark.table(target), n)


def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workforce fact read through the catalog by name."""
    tables.register_tables(spark, data_dir, (tables.WORKFORCE_TABLE,))
    return tables.read_table(spark, tables.WORKFORCE_TABLE)


def source_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's source when the profile names both a table and the star-schema query."""
    tables.register_tables(spark, data_dir, GOLD_TABLES)
    return tables.load_source(spark, {"gold_hr_table": tables.WORKFORCE_TABLE, "sql_query": star.star_snapshot_query()})


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition risk with its business unit, written with one partition per unit and read back."""
    database = scratch_database(spark, "partitioned")
    target = f"{database}.attrition_by_unit"
    fact = tables.read_parquet_table(spark, data_dir, tables.WORKFORCE_TABLE)
    result = scores.attrition_risk(fact, carry=["HR_Sector"])
    sinks.write_by_text(result, target, "HR_Sector")
    return spark.table(target).select(*result.columns)


def curate_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Materialise the curated gold tables (360 days of the workforce fact before ``as_of``, by
    default the current date) and return that fact."""
    database = scratch_database(spark, "curated")

    def read(name: str) -> DataFrame:
        return tables.read_parquet_table(spark, data_dir, name)

    targets = {k: f"{database}.{k}" for k in ("workforce", "compensation", "employee", "job")}
    fact = read(tables.WORKFORCE_TABLE)
    return curate.curate_snapshot(
        fact,
        read(tables.COMPENSATION_TABLE),
        read(tables.EMPLOYEE_TABLE),
        read(tables.JOB_TABLE),
        targets,
        as_of,
    )


def leaver_erasure(spark: SparkSession, data_dir: str, cutoff: dt.date | str) -> DataFrame:
    """Write the four tables with personal data without the people who left before ``cutoff``, and report
    what was erased."""
    database = scratch_database(spark, "erasure")
    names = (tables.WORKFORCE_TABLE, tables.COMPENSATION_TABLE, tables.EMPLOYEE_TABLE, tables.SEPARATIONS_TABLE)
    personal = {name: tables.read_parquet_table(spark, data_dir, name) for name in names}
    expired = erasure.expired_leavers(personal[tables.WORKFORCE_TABLE], personal[tables.SEPARATIONS_TABLE], cutoff)
    return erasure.erase(personal, {name: f"{database}.{name}" for name in names}, expired)


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet`` in micro-batches of about two gigabytes, however many files hold them."""
    schema = tables.read_parquet_table(spark, data_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", 2 << 30)
        .parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")
    )


def snapshot_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the workforce fact into a curated table holding the latest version per employee-date."""
    root = work_path(spark, "snapshot-ingest")
    paths = snapshot_ingest.IngestPaths(f"{root}/curated", f"{root}/quarantine", f"{root}/checkpoint")
    stream = _table_stream(spark, data_dir, tables.WORKFORCE_TABLE)
    snapshot_ingest.start_snapshot_ingest(stream, paths).awaitTermination()
    schema = tables.read_parquet_table(spark, data_dir, tables.WORKFORCE_TABLE).schema
    return snapshot_ingest.curated_rows(spark, paths, schema)


def regretted_leaver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream separation records into monthly counts of leavers and regretted voluntary leavers."""
    root = work_path(spark, "leaver-stream")
    paths = separations_stream.LeaverPaths(f"{root}/separations", f"{root}/monthly", f"{root}/checkpoint")
    stream = _table_stream(spark, data_dir, tables.SEPARATIONS_TABLE)
    separations_stream.start_leaver_counts(stream, paths).awaitTermination()
    return separations_stream.leaver_counts(spark, paths)


def missing_employee_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the workforce fact and report employees who vanish from it without a separation."""
    root = work_path(spark, "missing-employees")
    paths = missing_employees.WatchPaths(f"{root}/presence", f"{root}/checkpoint")
    missing_employees.start_watch(_table_stream(spark, data_dir, tables.WORKFORCE_TABLE), paths).awaitTermination()
    return missing_employees.missing_employees(spark, paths, tables.read_parquet_table(spark, data_dir, tables.SEPARATIONS_TABLE))


def attrition_model_refresh(spark: SparkSession, data_dir: str, refresh_dates: Sequence[dt.date]) -> DataFrame:
    """Retrain the leaving classifier at each date; better models replace the one in use."""
    fact, separations = (tables.read_parquet_table(spark, data_dir, t) for t in (tables.WORKFORCE_TABLE, tables.SEPARATIONS_TABLE))
    return model.quarterly_refresh(fact, separations, refresh_dates, work_path(spark, "leaving-models"))
