"""Input checks and data-quality reports over the raw workforce snapshot.

Every report is one scan with aggregate functions (partial aggregation before any shuffle);
joins against other tables are made on pre-aggregated keys, never on raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.functions.expressions import month_start, safe_ratio

# The 21 workforce columns a scoring run reads, by physical name.
REQUIRED_COLUMNS = (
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
)


def input_quality(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, binding: ColumnBinding = GOLD_BINDING
) -> DataFrame:
    """One row: missing required columns (exact names), row count, NULL employee ids, repeated
    employee-date keys, and whether the input passes (nothing missing, no NULL id)."""
    missing = [c for c in required if c not in df.columns]
    emp, date = binding("employee_id"), binding("event_date")
    has_emp, has_date = emp in df.columns, date in df.columns
    null_ids = F.count_if(quoted(emp).isNull()) if has_emp else F.lit(None).cast("long")
    summary = df.agg(F.count(F.lit(1)).alias("row_count"), null_ids.alias("null_employee_ids"))
    if has_emp and has_date:
        dupes = (
            df.where(quoted(emp).isNotNull() & quoted(date).isNotNull())
            .groupBy(quoted(emp), quoted(date))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.count(F.lit(1)))
            .scalar()
        )
    else:
        dupes = F.lit(None).cast("long")
    missing_col = F.array(*[F.lit(c) for c in missing]).cast(T.ArrayType(T.StringType()))
    return summary.select(
        missing_col.alias("missing_columns"),
        "row_count",
        "null_employee_ids",
        dupes.alias("duplicate_keys"),
        ((F.size(missing_col) == 0) & (F.coalesce(F.col("null_employee_ids"), F.lit(1)) == 0)).alias("passed"),
    )


def validate_input(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, binding: ColumnBinding = GOLD_BINDING) -> None:
    """Raise ``ValueError`` naming the missing columns or the NULL-id count when the input fails."""
    report = input_quality(df, required, binding).first()
    if report["passed"]:
        return
    problems = []
    if report["missing_columns"]:
        problems.append("missing columns: " + ", ".join(report["missing_columns"]))
    if report["null_employee_ids"]:
        problems.append(f"{report['null_employee_ids']} rows have a NULL {binding('employee_id')}")
    raise ValueError("input check failed: " + "; ".join(problems))


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _rows(entries: list[Column]) -> Column:
    return F.inline(F.array(*entries))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, NULL count, NaN count (0 for non-floating columns), NULL fraction."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(quoted(name).isNull()).alias(f"_n{i}"))
        nan = F.count_if(F.isnan(quoted(name))) if _is_floating(df, name) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"_x{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_total").alias("total_rows"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_x{i}").alias("nan_count"),
            safe_ratio(F.col(f"_n{i}").cast("double"), F.col("_total").cast("double")).alias("null_fraction"),
        )
        for i, name in enumerate(df.columns)
    ]
    return counts.select(_rows(entries))


def range_rules(binding: ColumnBinding = GOLD_BINDING) -> list[tuple[str, Column]]:
    """(rule, predicate) for measures outside their documented ranges; bounds inclusive, NULL never violates."""
    rating = quoted(binding("performance_rating"))
    engagement = quoted(binding("engagement_score"))
    inclusion = quoted(binding("diversity_ratio"))
    return [
        ("rating_range", (rating < 0) | (rating > 5) | F.isnan(rating)),
        ("engagement_range", (engagement < 0) | (engagement > 100)),
        ("inclusion_range", (inclusion < 0) | (inclusion > 1)),
        ("negative_tenure", quoted(binding("tenure_months")) < 0),
        ("negative_absence", quoted(binding("absence_days_90d")) < 0),
        ("negative_wage", quoted(binding("compensation_amount")) < 0),
    ]


def range_violations(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Rows breaking each range rule, every rule present even at 0."""
    rules = range_rules(binding)
    counts = df.agg(*[F.count_if(pred).alias(f"_r{i}") for i, (_, pred) in enumerate(rules)])
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, (rule, _) in enumerate(rules)
    ]
    return counts.select(_rows(entries))


def duplicate_snapshot_keys(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Employee-date keys held by more than one row, with distinct records and first/last load."""
    emp, date, rec, load = (binding(k) for k in ("employee_id", "event_date", "record_id", "load_timestamp"))
    per_record = (
        df.where(quoted(emp).isNotNull() & quoted(date).isNotNull())
        .groupBy(quoted(emp), quoted(date), quoted(rec))
        .agg(F.count(F.lit(1)).alias("n"), F.min(quoted(load)).alias("lo"), F.max(quoted(load)).alias("hi"))
    )
    return (
        per_record.groupBy(emp, date)
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.min("lo").alias("first_load"),
            F.max("hi").alias("last_load"),
        )
        .where(F.col("row_count") > 1)
    )


def orphan_job_codes(df: DataFrame, jobs: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Job codes of the snapshot that the job dimension does not know, with rows and employees."""
    code, emp = binding("job_code"), binding("employee_id")
    per_code = (
        df.where(quoted(code).isNotNull())
        .groupBy(quoted(code).alias("Job_Code"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(quoted(emp)).alias("employees"))
    )
    known = jobs.select(F.col("ID").alias("Job_Code"))
    return per_code.join(known, ["Job_Code"], "left_anti")


def orphan_compensation_rows(df: DataFrame, compensation: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Compensation rows with no snapshot row of the same employee and date (NULL never matches)."""
    emp, date = binding("employee_id"), binding("event_date")
    keys = df.select(quoted(emp).alias("Employee_ID"), quoted(date).alias("Snapshot_Date")).distinct()
    return compensation.join(keys, ["Employee_ID", "Snapshot_Date"], "left_anti").select(*compensation.columns)


def dim_employee_fanout(df: DataFrame, employees: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Employees with several dimension rows and the fact rows a join on employee alone adds."""
    emp = binding("employee_id")
    repeated = employees.groupBy("Employee_ID").agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") > 1)
    fact = df.groupBy(quoted(emp).alias("Employee_ID")).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = repeated.join(fact, ["Employee_ID"], "left").withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)))
    return joined.select(
        "Employee_ID", "dim_rows", "fact_rows", (F.col("fact_rows") * (F.col("dim_rows") - 1)).alias("extra_rows")
    )


def snapshot_after_termination(df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Snapshot rows dated after the employee's earliest recorded termination."""
    emp, date, rec = binding("employee_id"), binding("event_date"), binding("record_id")
    terminated = separations.groupBy(F.col("Employee_ID").alias(emp)).agg(
        F.min("Termination_Date").alias("termination_date")
    )
    rows = df.where(quoted(date).isNotNull() & quoted(emp).isNotNull()).select(quoted(rec), quoted(emp), quoted(date))
    joined = rows.join(terminated, [emp], "inner")
    return joined.where(F.col(date) > F.col("termination_date")).select(
        rec, emp, date, "termination_date", F.datediff(F.col(date), F.col("termination_date")).alias("days_after")
    )


def late_arrival_report(df: DataFrame, binding: ColumnBinding = GOLD_BINDING, late_after_days: int = 7) -> DataFrame:
    """Per snapshot month: rows, rows loaded more than ``late_after_days`` days late, and the worst delay.

    Delay is counted in calendar days from the snapshot date to the UTC date of the load.
    """
    date, load = quoted(binding("event_date")), quoted(binding("load_timestamp"))
    load_day = F.floor(F.unix_seconds(load) / F.lit(86400))
    days_late = (load_day - F.unix_date(date)).cast("int")
    return df.groupBy(month_start(date).alias("snapshot_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(days_late > late_after_days, 1).when(days_late.isNotNull(), 0)).cast("long").alias("late_rows"),
        F.max(days_late).alias("max_days_late"),
    )
