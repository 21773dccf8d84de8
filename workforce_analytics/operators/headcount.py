"""Headcount reports per business unit and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.functions.expressions import OPEN_POSITION_ID, month_start, unit_key
from workforce_analytics.operators.latest import latest_per_employee_date, latest_rows, real_employee
from workforce_analytics.operators.scores import attrition_columns


def distinct_headcount_by_unit_month(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Distinct employees, open-position rows and FTE per unit (case and spacing ignored) and month."""
    return headcount_by_group_month(df, unit_key(quoted(binding("business_unit"))), "unit", binding)


def headcount_by_group_month(df: DataFrame, group: Column, name: str, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Distinct employees, open-position rows and FTE per ``group`` value and month.

    FTE sums the latest-loaded row of each real employee's (employee, date) within the group.
    Real employees are de-duplicated first; the open-position rows, which may hold a large share
    of the table, are only counted, so they never gather in one task.
    """
    emp, date = binding("employee_id"), binding("event_date")
    dated = df.where(quoted(date).isNotNull()).select(
        group.alias("unit"),
        month_start(quoted(date)).alias("month"),
        quoted(emp).alias("_e"),
        quoted(date).alias("_d"),
        numeric(df, binding("headcount")).alias("_fte"),
        quoted(binding("load_timestamp")).alias("_load"),
        quoted(binding("record_id")).alias("_rec"),
        real_employee(binding).alias("_real"),
    )
    people = latest_rows(dated.where("_real"), ["unit", "_e", "_d"], [F.col("_load").desc(), F.col("_rec").desc()])
    others = dated.where(~F.col("_real"))
    rows = people.unionByName(others)
    out = rows.groupBy("unit", "month").agg(
        F.count_distinct(F.when(F.col("_real"), F.col("_e"))).alias("employees"),
        F.count_if(F.col("_e") == F.lit(OPEN_POSITION_ID)).alias("open_positions"),
        F.coalesce(F.sum(F.when(F.col("_real"), F.col("_fte"))), F.lit(0.0)).alias("fte"),
    )
    return out.withColumnRenamed("unit", name)


def headcount_by_job_family_month(df: DataFrame, jobs: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Distinct employees, open-position rows and FTE per job family of the job dimension and month.

    Rows whose job code the dimension does not know fall in the NULL family.  The job catalogue is
    small and is broadcast by the planner from its file size, so the snapshot does not shuffle
    for the lookup.
    """
    catalogue = jobs.select(F.col("ID").alias("_job_id"), F.col("Job_Family").alias("_family"))
    joined = df.join(catalogue, quoted(binding("job_code")) == F.col("_job_id"), "left")
    return headcount_by_group_month(joined, F.col("_family"), "job_family", binding)


def approx_distinct_employees_by_unit_month(
    df: DataFrame, binding: ColumnBinding = GOLD_BINDING, log_entries: int = 14
) -> DataFrame:
    """Approximate distinct employees per unit (exact text) and month.

    Theta sketches hold up to 2 to the power of ``log_entries`` hashes: groups below that are exact, larger ones are off by
    less than 1 % as a rule.
    """
    date = binding("event_date")
    return (
        df.where(quoted(date).isNotNull())
        .groupBy(quoted(binding("business_unit")), month_start(quoted(date)).alias("month"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg(quoted(binding("employee_id")), log_entries)).alias("approx_employees"))
    )


def attrition_bucket_trend(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Scored rows and mean 60-day risk per month (NULL month included) and attrition bucket."""
    risk = attrition_columns(df, binding)
    return df.groupBy(month_start(quoted(binding("event_date"))).alias("month"), risk["attrition_risk_bucket"].alias("attrition_risk_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(risk["risk_60_days"]).alias("mean_risk_60")
    )


def engagement_trend_by_unit(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Monthly mean engagement per unit with a trailing three-row mean, over latest-loaded rows."""
    date = binding("event_date")
    rows = latest_per_employee_date(df, binding)
    monthly = rows.groupBy(unit_key(quoted(binding("business_unit"))).alias("unit"), month_start(quoted(date)).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(numeric(rows, binding("engagement_score"))).alias("mean_engagement")
    )
    window = Window.partitionBy("unit").orderBy("month").rowsBetween(-2, 0)
    return monthly.select("unit", "month", "rows", "mean_engagement", F.avg("mean_engagement").over(window).alias("rolling_3"))

