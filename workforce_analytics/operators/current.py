"""Reports on current snapshots: each real employee's latest row, scored and ranked.

Top-k per group uses ``row_number() <= k`` over the group window; Spark plans a partial group
limit before the shuffle, so a large unit or role sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.functions.expressions import gender_key, unit_key
from workforce_analytics.operators.compensation import compensation_anomaly
from workforce_analytics.operators.latest import current_snapshots, latest_rows
from workforce_analytics.operators.scores import attrition_columns, flight_risk_columns, key_talent, mobility_columns


def top_k(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based ``rank``."""
    window = Window.partitionBy(quoted(group)).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= k)


def attrition_risk_latest(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Attrition risk of every employee on their current snapshot, with date and unit."""
    cur = current_snapshots(df, binding)
    risk = attrition_columns(cur, binding)
    return cur.select(
        quoted(binding("employee_id")),
        quoted(binding("event_date")),
        quoted(binding("business_unit")),
        *[col.alias(name) for name, col in risk.items()],
    )


def key_talent_flight_risk(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Flight risk of current top performers and critical-role holders."""
    cur = current_snapshots(df, binding)
    flight = flight_risk_columns(cur, binding)
    return cur.where(key_talent(cur, binding)).select(
        quoted(binding("employee_id")),
        quoted(binding("event_date")),
        quoted(binding("business_unit")),
        *[col.alias(name) for name, col in flight.items()],
    )


def top_flight_risk_per_unit(df: DataFrame, binding: ColumnBinding = GOLD_BINDING, k: int = 10) -> DataFrame:
    """The ``k`` current employees most at risk of leaving in each unit (ties by employee id)."""
    emp, unit = binding("employee_id"), binding("business_unit")
    cur = current_snapshots(df, binding)
    scored = cur.select(quoted(unit), quoted(emp), flight_risk_columns(cur, binding)["flight_risk_score"].alias("flight_risk_score"))
    ranked = top_k(scored, unit, [F.col("flight_risk_score").desc(), F.col(emp).asc()], k)
    return ranked.select(unit, F.col("rank").cast("int").alias("rank"), emp, "flight_risk_score")


def mobility_candidates_top_k(df: DataFrame, binding: ColumnBinding = GOLD_BINDING, k: int = 5) -> DataFrame:
    """Per current role, the ``k`` strongest candidates whose recommendation is a step up."""
    emp, role, perf = binding("employee_id"), binding("current_role"), binding("performance_rating")
    cur = current_snapshots(df, binding)
    mob = mobility_columns(cur, binding)
    rows = cur.select(
        quoted(role),
        quoted(emp),
        numeric(cur, perf).alias("_perf"),
        mob["recommended_role"].alias("recommended_role"),
        mob["mobility_confidence"].alias("mobility_confidence"),
    ).where(F.col(role).isNotNull() & (F.col("recommended_role") != F.col(role)))
    order = [F.col("mobility_confidence").desc(), F.col("_perf").desc_nulls_last(), F.col(emp).asc()]
    ranked = top_k(rows, role, order, k)
    return ranked.select(role, F.col("rank").cast("int").alias("rank"), emp, "recommended_role", "mobility_confidence")


def comp_anomaly_latest(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Pay outliers among current employees, band statistics taken over current snapshots only."""
    return compensation_anomaly(current_snapshots(df, binding), binding)


def current_employee_versions(employees: DataFrame) -> DataFrame:
    """Each employee's current dimension row: greatest date, then greatest e-mail (NULL lowest)."""
    return latest_rows(
        employees, ["Employee_ID"], [F.col("Snapshot_Date").desc(), F.col("Email_Address").desc_nulls_last()]
    )


def with_demographics(df: DataFrame, employees: DataFrame, binding: ColumnBinding) -> DataFrame:
    """Current snapshots with the ``gender`` and ``ethnicity`` of the employee dimension."""
    emp = binding("employee_id")
    people = current_employee_versions(employees).select(
        F.col("Employee_ID").alias(emp), gender_key(F.col("Gender")).alias("gender"), F.col("Ethnicity").alias("ethnicity")
    )
    return current_snapshots(df, binding).join(people, [emp], "left")


def diversity_mix_by_unit(df: DataFrame, employees: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Gender and ethnicity composition of each unit (case and spacing of the unit ignored)."""
    rows = with_demographics(df, employees, binding)
    counts = rows.groupBy(unit_key(quoted(binding("business_unit"))).alias("unit"), "gender", "ethnicity").agg(
        F.count(F.lit(1)).alias("employees")
    )
    total = F.sum("employees").over(Window.partitionBy("unit"))
    return counts.select("unit", "gender", "ethnicity", "employees", (F.col("employees") / total).alias("share"))


def gender_pay_gap_by_grade(df: DataFrame, employees: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Mean pay of women and men per pay grade on current snapshots, with the relative gap in percent."""
    grade, pay = binding("pay_band"), binding("compensation_amount")
    rows = with_demographics(df, employees, binding).where(quoted(grade).isNotNull() & quoted(pay).isNotNull())
    wage = numeric(rows, pay)
    out = rows.groupBy(quoted(grade)).agg(
        F.count_if(F.col("gender") == "F").alias("female_count"),
        F.count_if(F.col("gender") == "M").alias("male_count"),
        F.avg(F.when(F.col("gender") == "F", wage)).alias("female_mean_pay"),
        F.avg(F.when(F.col("gender") == "M", wage)).alias("male_mean_pay"),
    )
    gap = F.when(
        F.col("male_mean_pay") != 0,
        F.round((F.col("male_mean_pay") - F.col("female_mean_pay")) / F.col("male_mean_pay") * F.lit(100.0), 2),
    )
    return out.select(grade, "female_count", "male_count", "female_mean_pay", "male_mean_pay", gap.alias("gap_pct"))
