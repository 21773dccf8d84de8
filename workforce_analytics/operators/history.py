"""Histories over time: dimension validity, point-in-time lookups, pay changes and unit moves.

Point-in-time ("as-of") lookups never pair every fact row with every version.  The distinct
(employee, date) keys of the facts are unioned with the versions, and a running ``last``
over each employee's timeline carries the version in effect forward.  An employee's timeline
holds one row per distinct date, so no task sees more than one employee's history; the result
is then joined back to the fact rows on (employee, date), a key that even the open-position id
spreads over every month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.functions.expressions import band_rank, safe_ratio, text_key, unit_key
from workforce_analytics.operators.latest import latest_per_employee_date, latest_rows
from workforce_analytics.operators.scores import attrition_columns


def as_of_lookup(keys: DataFrame, versions: DataFrame, emp: str, date: str, version_date: str, fields: Sequence[str]) -> DataFrame:
    """For each (``emp``, ``date``) key, the version with the greatest ``version_date`` on or before it.

    ``versions`` holds at most one row per (``emp``, ``version_date``).  Returns the keys with
    ``version_date`` and ``fields`` of the version in effect (NULL when none).
    """
    key_rows = keys.select(
        F.col(emp), F.col(date).alias("_d"), F.lit(1).alias("_is_key"), F.lit(None).alias("_v")
    )
    payload = F.struct(F.col(version_date).alias(version_date), *[F.col(f) for f in fields])
    version_rows = versions.select(F.col(emp), F.col(version_date).alias("_d"), F.lit(0).alias("_is_key"), payload.alias("_v"))
    timeline = key_rows.unionByName(version_rows, allowMissingColumns=False)
    window = Window.partitionBy(emp).orderBy("_d", "_is_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn("_in_effect", F.last("_v", ignorenulls=True).over(window))
    return carried.where(F.col("_is_key") == 1).select(
        F.col(emp), F.col("_d").alias(date), *[F.col("_in_effect")[f].alias(f) for f in [version_date, *fields]]
    )


def employee_scd2_history(employees: DataFrame) -> DataFrame:
    """Validity intervals of the employee dimension: one row per distinct row, valid until the
    employee's next greater date (NULL for the current version)."""
    rows = employees.dropDuplicates()
    dates = employees.select("Employee_ID", "Snapshot_Date").distinct()
    window = Window.partitionBy("Employee_ID").orderBy("Snapshot_Date")
    bounds = dates.select("Employee_ID", "Snapshot_Date", F.lead("Snapshot_Date").over(window).alias("valid_to"))
    joined = rows.join(bounds, ["Employee_ID", "Snapshot_Date"], "left")
    return joined.select(
        *[F.col(c) for c in employees.columns],
        F.col("Snapshot_Date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def point_in_time_employee_join(df: DataFrame, employees: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Each snapshot row with the employee-dimension version in effect on its date; no row is multiplied."""
    emp, date, rec = binding("employee_id"), binding("event_date"), binding("record_id")
    versions = latest_rows(
        employees, ["Employee_ID", "Snapshot_Date"], [F.col("Email_Address").desc_nulls_last()]
    ).select(
        F.col("Employee_ID").alias("_dim_emp"), F.col("Snapshot_Date").alias("dim_date"), "Gender", "Ethnicity", "Email_Address"
    )
    versions = versions.withColumn("_until", F.lead("dim_date").over(Window.partitionBy("_dim_emp").orderBy("dim_date")))
    in_effect = (
        (quoted(emp) == F.col("_dim_emp"))
        & (quoted(date) >= F.col("dim_date"))
        & (F.col("_until").isNull() | (quoted(date) < F.col("_until")))
    )
    return df.select(quoted(rec), quoted(emp), quoted(date)).join(versions, in_effect, "left").select(
        rec, emp, date, "dim_date", "Gender", "Ethnicity", "Email_Address"
    )


def pay_by_date(compensation: DataFrame) -> DataFrame:
    """One row per (employee, compensation date) with the greatest non-NULL base pay as a double."""
    return compensation.groupBy("Employee_ID", "Snapshot_Date").agg(
        F.max(numeric(compensation, "Base_Pay_Amount")).alias("base_pay")
    )


def compensation_as_of_join(df: DataFrame, compensation: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Each snapshot row with the employee's latest compensation record on or before its date."""
    emp, date, rec = binding("employee_id"), binding("event_date"), binding("record_id")
    versions = pay_by_date(compensation).select(
        F.col("Employee_ID").alias(emp), F.col("Snapshot_Date").alias("pay_date"), "base_pay"
    )
    keys = df.where(quoted(emp).isNotNull() & quoted(date).isNotNull()).select(quoted(emp), quoted(date)).distinct()
    lookup = as_of_lookup(keys, versions, emp, date, "pay_date", ["base_pay"])
    return df.select(quoted(rec), quoted(emp), quoted(date)).join(lookup, [emp, date], "left").select(
        rec, emp, date, "pay_date", "base_pay"
    )


def pay_change_history(compensation: DataFrame) -> DataFrame:
    """Base pay at every compensation date with the change from the employee's previous date."""
    pay = pay_by_date(compensation)
    window = Window.partitionBy("Employee_ID").orderBy("Snapshot_Date")
    withprev = pay.withColumn("previous_pay", F.lag("base_pay").over(window))
    change = F.round(safe_ratio(F.col("base_pay") - F.col("previous_pay"), F.col("previous_pay")) * F.lit(100.0), 2)
    return withprev.select("Employee_ID", "Snapshot_Date", "base_pay", "previous_pay", change.alias("change_pct"))


def comp_grade_mismatch(df: DataFrame, compensation: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Employee-dates whose workforce pay grade and compensation grade differ (case and spaces ignored).

    Both sides are first reduced to (employee, date, grade) with a row count, so the join sees
    one row per grade and the number of matching row pairs is the product of the counts.
    """
    emp, date, grade = binding("employee_id"), binding("event_date"), binding("pay_band")
    left = (
        df.where(quoted(grade).isNotNull())
        .groupBy(quoted(emp).alias("Employee_ID"), quoted(date).alias("Snapshot_Date"), quoted(grade).alias("workforce_grade"))
        .agg(F.count(F.lit(1)).alias("_nw"))
    )
    right = (
        compensation.where(F.col("Supervisory_Current_Position_Pay_Grade").isNotNull())
        .groupBy("Employee_ID", "Snapshot_Date", F.col("Supervisory_Current_Position_Pay_Grade").alias("comp_grade"))
        .agg(F.count(F.lit(1)).alias("_nc"))
    )
    joined = left.join(right, ["Employee_ID", "Snapshot_Date"], "inner")
    differ = text_key(F.col("workforce_grade")) != text_key(F.col("comp_grade"))
    return joined.where(differ).select(
        "Employee_ID", "Snapshot_Date", "workforce_grade", "comp_grade", (F.col("_nw") * F.col("_nc")).alias("pairs")
    )


def _previous(column: str, emp: str, date: str) -> Column:
    return F.lag(column).over(Window.partitionBy(emp).orderBy(date))


def unit_transfer_flows(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Moves between business units from consecutive snapshots of each employee."""
    emp, date, unit = binding("employee_id"), binding("event_date"), binding("business_unit")
    rows = latest_per_employee_date(df, binding).select(quoted(emp), quoted(date), unit_key(quoted(unit)).alias("to_unit"))
    rows = rows.where(F.col("to_unit").isNotNull()).withColumn("from_unit", _previous("to_unit", emp, date))
    moves = rows.where(F.col("from_unit").isNotNull() & (F.col("from_unit") != F.col("to_unit")))
    return moves.groupBy("from_unit", "to_unit").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct(emp).alias("employees")
    )


def risk_bucket_escalations(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Rows whose attrition bucket ranks above that of the employee's previous snapshot."""
    emp, date = binding("employee_id"), binding("event_date")
    rows = latest_per_employee_date(df, binding)
    risk = attrition_columns(rows, binding)
    scored = rows.select(
        quoted(emp), quoted(date), risk["attrition_risk_bucket"].alias("attrition_risk_bucket"), risk["risk_60_days"].alias("risk_60_days")
    )
    scored = scored.withColumn("previous_date", _previous(date, emp, date)).withColumn(
        "previous_bucket", _previous("attrition_risk_bucket", emp, date)
    )
    rose = band_rank(F.col("attrition_risk_bucket")) > band_rank(F.col("previous_bucket"))
    return scored.where(F.col("previous_bucket").isNotNull() & rose).select(
        emp, date, "previous_date", "previous_bucket", "attrition_risk_bucket", "risk_60_days"
    )


def mobility_recommendation_outcomes(df: DataFrame, binding: ColumnBinding = GOLD_BINDING, horizon_days: int = 365) -> DataFrame:
    """How often the mobility rule's recommendations were followed by a real role change.

    Rows are the latest-loaded snapshot of each real employee and date with a role.  Each is
    labelled ``moved`` when the employee's role differs on a later row within ``horizon_days``;
    only rows at least ``horizon_days`` before the table's last date count, so every outcome is
    observable.  Per recommendation (Senior, Lead or none): rows, moves and the move rate.

    A role change is found without pairing rows: consecutive rows with the same role form a
    run, and a row's next change is the start of the employee's next run.
    """
    from workforce_analytics.operators.scores import mobility_columns

    emp, date, role = binding("employee_id"), binding("event_date"), binding("current_role")
    rows = latest_per_employee_date(df, binding).where(quoted(role).isNotNull())
    rec = mobility_columns(rows, binding)["recommended_role"]
    step = (
        F.when(rec == F.concat(quoted(role), F.lit(" - Senior")), F.lit("Senior"))
        .when(rec == F.concat(quoted(role), F.lit(" - Lead")), F.lit("Lead"))
        .otherwise(F.lit("none"))
    )
    timeline = Window.partitionBy(emp).orderBy(date)
    marked = rows.select(quoted(emp), quoted(date), quoted(role), step.alias("recommendation")).withColumn(
        "_changed", F.coalesce((F.lag(role).over(timeline) != F.col(role)).cast("int"), F.lit(0))
    )
    marked = marked.withColumn("_run", F.sum("_changed").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(emp, "_run").agg(F.min(date).alias("_start"))
    runs = runs.withColumn("_next_change", F.lead("_start").over(Window.partitionBy(emp).orderBy("_run")))
    labelled = marked.join(runs.select(emp, "_run", "_next_change"), [emp, "_run"], "inner")
    last_date = df.agg(F.max(quoted(date))).scalar()
    observable = labelled.where(F.col(date) <= F.date_sub(last_date, horizon_days))
    moved = (F.col("_next_change").isNotNull() & (F.col("_next_change") <= F.date_add(F.col(date), horizon_days))).cast("int")
    return observable.groupBy("recommendation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(moved).cast("long").alias("moved"),
        F.avg(moved).alias("move_rate"),
    )
