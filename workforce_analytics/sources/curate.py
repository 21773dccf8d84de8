"""Curating the gold layer: history window, de-duplication and materialised tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.sources.sinks import write_table

# Columns of the curated workforce fact, in table order.
CURATED_WORKFORCE_COLUMNS = (
    "Snapshot_Date",
    "Employee_ID",
    "Attr_tenure",
    "Attr_change_in_inflation",
    "Attr_prmtn",
    "Attr_rating_high",
    "Attr_mgr_change",
    "Attr_ltral",
    "HC_Total_Days_On_Leave",
    "Attr_OV_Engagement",
    "Location_Description",
    "Employee_Function",
    "Potential",
    "Eligibility_for_Scorecard_Flag",
    "Attr_OV_Talent_Development",
    "Position_Title",
    "FTE_Factor",
    "Attr_OV_Inclusion",
    "Wage",
    "GS",
    "HR_Sector",
    "Job_Code",
)
CURATED_COMPENSATION_COLUMNS = (
    "Snapshot_Date",
    "Employee_ID",
    "Job_Level_Pay_Code",
    "Base_Pay_Amount",
    "Supervisory_Current_Position_Pay_Grade",
)
CURATED_EMPLOYEE_COLUMNS = (
    "Employee_ID",
    "Snapshot_Date",
    "Email_Address",
    "First_Name",
    "Last_Name",
    "Gender",
    "Ethnicity",
)
CURATED_JOB_COLUMNS = ("ID", "Job_Profile", "Job_Function", "Job_Family", "Compensation_Grade")


def history_filter(
    df: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = 360,
    binding: ColumnBinding = GOLD_BINDING,
) -> DataFrame:
    """Rows dated on or after ``as_of - days`` (``as_of`` defaults to today); NULL dates are dropped.

    The bound is a constant, so the filter reaches the Parquet scan as a pushed predicate.
    """
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return df.where(quoted(binding("event_date")) >= F.date_sub(anchor, days))


def snapshot_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing all columns with NULL equal to NULL."""
    return df.dropDuplicates()


def curate_snapshot(
    workforce: DataFrame,
    compensation: DataFrame,
    employee: DataFrame,
    job: DataFrame,
    targets: Mapping[str, str],
    as_of: dt.date | str | None = None,
    days: int = 360,
) -> DataFrame:
    """Materialise the curated gold tables and return the curated workforce fact.

    The workforce fact keeps the last ``days`` days before ``as_of``; the compensation fact and
    both dimensions are written unfiltered.  ``targets`` maps ``workforce``, ``compensation``,
    ``employee`` and ``job`` to table names; each target is replaced, schema included.
    """
    missing = [k for k in ("workforce", "compensation", "employee", "job") if not targets.get(k)]
    if missing:
        raise ValueError(f"curate targets lack {', '.join(missing)}")
    spark: SparkSession = workforce.sparkSession
    curated = history_filter(workforce, as_of, days).select(*[quoted(c) for c in CURATED_WORKFORCE_COLUMNS])
    write_table(curated, targets["workforce"])
    write_table(compensation.select(*[quoted(c) for c in CURATED_COMPENSATION_COLUMNS]), targets["compensation"])
    write_table(employee.select(*[quoted(c) for c in CURATED_EMPLOYEE_COLUMNS]), targets["employee"])
    write_table(job.select(*[quoted(c) for c in CURATED_JOB_COLUMNS]), targets["job"])
    return spark.table(targets["workforce"])
