"""Flatten the HR star schema into the 22-column workforce snapshot.

Every workforce row takes its pay from the compensation record of the same employee and date and its job
family from the job catalogue.  The employee dimension adds no column: a row only occurs as often as its
employee has versions there, once if none.  So the dimension is reduced to a count per employee, and rows are repeated
last, when all other joins are done.

Whole workforce rows move between tasks once, by employee, and stay together afterwards, so that totals per employee can
be worked out where the rows are.  The id of open positions holds a large part of all rows, so its rows, and those
without an id, are spread by date: ``place`` is their date, and the same day for everybody else.  Pay is found by
employee and place first; only then are dates compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from workforce_analytics.functions.expressions import OPEN_POSITION_ID
from workforce_analytics.sources.tables import (
    COMPENSATION_TABLE,
    EMPLOYEE_TABLE,
    JOB_TABLE,
    WORKFORCE_TABLE,
)


def _double(expression: str) -> str:
    return f"try_cast({expression} AS double)"


# Each result column and where it comes from.
SNAPSHOT_COLUMNS = {
    "employee_id": "fact.Employee_ID",
    "snapshot_date": "fact.Snapshot_Date",
    "tenure_months": _double("Attr_tenure"),
    "salary_change_pct": _double("Attr_change_in_inflation"),
    "promotion_count_12m": _double("Attr_prmtn"),
    "performance_rating": _double("Attr_rating_high"),
    "manager_changes_12m": _double("Attr_mgr_change"),
    "internal_moves_12m": _double("Attr_ltral"),
    "absence_days_90d": _double("HC_Total_Days_On_Leave"),
    "engagement_score": _double("Attr_OV_Engagement"),
    "location": "Location_Description",
    "job_family": "coalesce(family, Employee_Function)",
    "top_performer_flag": _double("Potential"),
    "critical_role_flag": _double("Eligibility_for_Scorecard_Flag"),
    "leadership_pipeline_flag": _double("Attr_OV_Talent_Development"),
    "current_role": "Position_Title",
    "headcount": _double("FTE_Factor"),
    "diversity_ratio": _double("Attr_OV_Inclusion"),
    "compensation_amount": _double("coalesce(amount, Wage)"),
    "pay_band": "coalesce(grade, GS)",
    "business_unit": "HR_Sector",
    "hiring_velocity_score": _double("Attr_prmtn"),
}

ANY_DAY = "DATE'0001-01-01'"

STAR_SNAPSHOT_QUERY = f"""
WITH fact AS (
  SELECT *, CASE WHEN Employee_ID <> {OPEN_POSITION_ID} THEN {ANY_DAY} ELSE coalesce(Snapshot_Date, {ANY_DAY}) END AS place FROM {{workforce}}
), places AS (
  SELECT DISTINCT place AS day FROM fact
), versions AS (
  SELECT Employee_ID AS person, count(*) AS copies FROM {{employee}} GROUP BY Employee_ID HAVING count(*) > 1
), repeats AS (
  SELECT /*+ BROADCAST(places) */ person, day, copies FROM versions JOIN places ON person = {OPEN_POSITION_ID} OR day = {ANY_DAY}
), pay AS (
  SELECT
    Employee_ID AS person, CASE WHEN Employee_ID <> {OPEN_POSITION_ID} THEN {ANY_DAY} ELSE Snapshot_Date END AS area, Snapshot_Date AS day,
    Base_Pay_Amount AS amount, Supervisory_Current_Position_Pay_Grade AS grade
  FROM {{compensation}}
), catalogue AS (
  SELECT ID AS code, Job_Family AS family FROM {{job}}
), single AS (
  SELECT {', '.join(f'{source} AS {name}' for name, source in SNAPSHOT_COLUMNS.items())}, coalesce(copies, 1) AS copies
  FROM fact
  LEFT JOIN catalogue ON code = Job_Code
  LEFT JOIN pay ON pay.person = fact.Employee_ID AND area = place AND date_diff(pay.day, fact.Snapshot_Date) = 0
  LEFT JOIN repeats ON repeats.person = fact.Employee_ID AND repeats.day = place
)
SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM single LATERAL VIEW explode(sequence(1, copies)) AS copy
"""


def star_snapshot_query(
    workforce: str = WORKFORCE_TABLE,
    compensation: str = COMPENSATION_TABLE,
    employee: str = EMPLOYEE_TABLE,
    job: str = JOB_TABLE,
) -> str:
    """The star-schema source query over the given table names, for a profile's ``sql_query``."""
    return STAR_SNAPSHOT_QUERY.format(workforce=workforce, compensation=compensation, employee=employee, job=job)


def star_snapshot(workforce: DataFrame, compensation: DataFrame, employee: DataFrame, job: DataFrame) -> DataFrame:
    """The flattened 22-column snapshot of four frames."""
    return workforce.sparkSession.sql(STAR_SNAPSHOT_QUERY, workforce=workforce, compensation=compensation, employee=employee, job=job)
