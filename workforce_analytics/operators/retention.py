"""Leaving and staying: realised attrition, separations, cohorts, survival and score backtests.

Labels ("left within N days") come from the few employees and dates that a separation follows in time; only ids and
dates move to find them, and they are joined to the snapshots afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.functions.expressions import month_start, safe_ratio, unit_key
from workforce_analytics.operators.latest import latest_per_employee_date, latest_rows, real_employee
from workforce_analytics.operators.scores import attrition_columns

VOLUNTARY = "Voluntary"


def leaving_days(df: DataFrame, separations: DataFrame, emp: str, date: str, horizon_days: int) -> DataFrame:
    """Each employee and date of ``df``, once, after which the employee leaves within ``horizon_days`` days."""
    exits = separations.select(F.col("Employee_ID").alias("_leaver"), F.col("Termination_Date").alias("_exit")).distinct()
    soon = (F.col("_exit") > quoted(date)) & (F.col("_exit") <= F.date_add(quoted(date), horizon_days))
    return df.select(quoted(emp), quoted(date)).join(exits, (quoted(emp) == F.col("_leaver")) & soon).select(quoted(emp), quoted(date)).distinct()


def observable_until(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> Column:
    """The last date whose 60-day outcome lies inside the data."""
    return F.date_sub(df.agg(F.max(quoted(binding("event_date")))).scalar(), 60)


def labelled_snapshots(
    df: DataFrame,
    separations: DataFrame,
    horizon_days: int,
    label: str,
    binding: ColumnBinding = GOLD_BINDING,
    until: dt.date | str | Column | None = None,
) -> DataFrame:
    """Latest-loaded row per real employee and date, optionally dated up to ``until``, with
    ``label`` = 1 when the employee left within ``horizon_days`` days after the snapshot."""
    emp, date = binding("employee_id"), binding("event_date")
    rows = latest_per_employee_date(df, binding)
    if until is not None:
        bound = until if isinstance(until, Column) else F.lit(str(until)).cast("date")
        rows = rows.where(quoted(date) <= bound)
    leaving = leaving_days(df.where(real_employee(binding)), separations, emp, date, horizon_days).withColumn("_leaves", F.lit(1))
    return rows.join(leaving, [emp, date], "left").withColumn(label, F.coalesce("_leaves", F.lit(0))).drop("_leaves")


def _leave_summary(scored: DataFrame, group: list) -> DataFrame:
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("left_60d").cast("long").alias("leavers"),
        F.avg("left_60d").alias("leave_rate"),
        F.avg("risk_60_days").alias("mean_risk_60"),
    )


def attrition_backtest(
    df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING, until: dt.date | str | None = None
) -> DataFrame:
    """Observed 60-day leave rate and mean risk per attrition bucket, over snapshots up to
    ``until`` (by default :func:`observable_until`)."""
    rows = labelled_snapshots(df, separations, 60, "left_60d", binding, until or observable_until(df, binding))
    risk = attrition_columns(rows, binding)
    scored = rows.select("left_60d", risk["risk_60_days"].alias("risk_60_days"), risk["attrition_risk_bucket"].alias("attrition_risk_bucket"))
    return _leave_summary(scored, ["attrition_risk_bucket"])


def risk_calibration_bins(
    df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING, until: dt.date | str | None = None
) -> DataFrame:
    """Observed 60-day leave rate per ten-point band of 60-day risk (100 falls in band 9), over
    snapshots up to ``until`` (by default :func:`observable_until`)."""
    rows = labelled_snapshots(df, separations, 60, "left_60d", binding, until or observable_until(df, binding))
    risk = attrition_columns(rows, binding)["risk_60_days"]
    scored = rows.select("left_60d", risk.alias("risk_60_days"))
    scored = scored.withColumn("risk_bin", F.least(F.floor(F.col("risk_60_days") / 10), F.lit(9)).cast("int"))
    return _leave_summary(scored, ["risk_bin"]).select("risk_bin", "rows", "leavers", "leave_rate", "mean_risk_60")


def latest_separations(separations: DataFrame) -> DataFrame:
    """One row per (employee, termination date): the latest-keyed record of a double entry."""
    return latest_rows(
        separations, ["Employee_ID", "Termination_Date"], [F.col("Record_Created").desc(), F.col("Separation_ID").desc()]
    )


def separations_by_reason_month(separations: DataFrame) -> DataFrame:
    """Separations, distinct employees and regretted leavers per month and reason."""
    seps = latest_separations(separations)
    return seps.groupBy(month_start(F.col("Termination_Date")).alias("month"), F.col("Termination_Reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("separations"),
        F.count_distinct("Employee_ID").alias("employees"),
        F.count_if(F.col("Regretted_Flag") == F.lit(True)).alias("regretted"),
    )


def attrition_rate_actual(df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Realised monthly attrition: distinct leavers over distinct employees present in the month."""
    emp, date = binding("employee_id"), binding("event_date")
    present = df.where(quoted(date).isNotNull()).groupBy(month_start(quoted(date)).alias("month")).agg(
        F.count_distinct(F.when(real_employee(binding), quoted(emp))).alias("employees")
    )
    leavers = separations.groupBy(month_start(F.col("Termination_Date")).alias("month")).agg(
        F.count_distinct("Employee_ID").alias("leavers"),
        F.count_distinct(F.when(F.col("Termination_Reason") == VOLUNTARY, F.col("Employee_ID"))).alias("voluntary_leavers"),
    )
    joined = present.join(leavers, ["month"], "left").fillna(0, ["leavers", "voluntary_leavers"])
    return joined.select(
        "month",
        "employees",
        "leavers",
        "voluntary_leavers",
        safe_ratio(F.col("leavers").cast("double"), F.col("employees").cast("double")).alias("attrition_rate"),
    )


def cohort_retention(df: DataFrame, binding: ColumnBinding = GOLD_BINDING, max_months: int = 12) -> DataFrame:
    """Share of each monthly entry cohort still present 1..``max_months`` months later.

    Employees first seen in the table's earliest month are left out (their entry is unknown),
    and only offsets that do not run past the table's latest month are reported.
    """
    emp, date = binding("employee_id"), binding("event_date")
    dated = df.where(quoted(date).isNotNull())
    first_month = dated.agg(F.min(month_start(quoted(date)))).scalar()
    last_month = dated.agg(F.max(month_start(quoted(date)))).scalar()
    presence = dated.where(real_employee(binding)).select(quoted(emp).alias("e"), month_start(quoted(date)).alias("m")).distinct()
    cohorts = presence.groupBy("e").agg(F.min("m").alias("cohort_month")).where(F.col("cohort_month") > first_month)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(1), F.lit(max_months))).alias("months_after")
    ).where(F.add_months("cohort_month", F.col("months_after")) <= last_month)
    later = presence.join(cohorts, ["e"], "inner").select(
        "cohort_month", F.months_between("m", "cohort_month").cast("int").alias("months_after")
    )
    retained = later.where(F.col("months_after").between(1, max_months)).groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("retained")
    )
    out = offsets.join(retained, ["cohort_month", "months_after"], "left").fillna(0, ["retained"])
    return out.select(
        "cohort_month",
        F.col("months_after").cast("int").alias("months_after"),
        "cohort_size",
        "retained",
        (F.col("retained") / F.col("cohort_size")).alias("retention"),
    )


def lifetimes(df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Each real employee's ``start`` (first snapshot), ``unit`` then, and ``days`` until they left (``event`` 1) or were last seen (0).

    The unit is taken from the latest-loaded row on the first snapshot date.  Employees without a
    termination on or after their start are censored at their last snapshot.
    """
    emp, date, unit = binding("employee_id"), binding("event_date"), binding("business_unit")
    rows = df.where(real_employee(binding) & quoted(date).isNotNull())
    first = latest_rows(
        rows, [emp], [quoted(date).asc(), quoted(binding("load_timestamp")).desc(), quoted(binding("record_id")).desc()]
    ).select(quoted(emp), quoted(date).alias("start"), unit_key(quoted(unit)).alias("unit"))
    last = rows.groupBy(quoted(emp)).agg(F.max(quoted(date)).alias("last_seen"))
    people = first.join(last, [emp], "inner")
    ends = separations.select(F.col("Employee_ID").alias(emp), "Termination_Date").join(
        people.select(emp, "start"), [emp], "inner"
    ).where(F.col("Termination_Date") >= F.col("start")).groupBy(emp).agg(F.min("Termination_Date").alias("ended"))
    return people.join(ends, [emp], "left").select(
        quoted(emp),
        "start",
        "unit",
        F.datediff(F.coalesce("ended", "last_seen"), F.col("start")).alias("days"),
        F.col("ended").isNotNull().cast("int").alias("event"),
    )


def tenure_survival_curve(df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Kaplan-Meier retention per business unit, from an employee's first snapshot to termination (see :func:`lifetimes`).

    One row per unit and event time; ``survival`` is the running product of ``1 - events / at_risk``.
    """
    lives = lifetimes(df, separations, binding)
    per_time = lives.groupBy("unit", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("event").cast("long").alias("events"))
    later_first = Window.partitionBy("unit").orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_time.withColumn("at_risk", F.sum("n").over(later_first)).where(F.col("events") > 0)
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    running = Window.partitionBy("unit").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = with_risk.withColumn("_zero", F.sum(F.when(factor <= 0, 1).otherwise(0)).over(running)).withColumn(
        "_log", F.sum(F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0))).over(running)
    )
    survival = F.when(F.col("_zero") > 0, F.lit(0.0)).otherwise(F.exp("_log"))
    return curve.select("unit", F.col("days").cast("int").alias("days"), F.col("at_risk").cast("long").alias("at_risk"), "events", survival.alias("survival"))


def attrition_rate_by_unit_month(df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Realised monthly attrition per business unit (case and spacing ignored).

    ``employees`` counts distinct real employees with a snapshot in the unit and month.  A leaver
    belongs to the unit of their latest-loaded snapshot dated on or before the termination
    (an as-of lookup over each employee's timeline, not a pairing of rows); ``leavers`` counts
    distinct employees terminated in the month, double entries once.  Units and months come
    from the snapshot; leavers whose unit or month has no snapshot rows are not reported.
    """
    from workforce_analytics.operators.history import as_of_lookup

    emp, date = binding("employee_id"), binding("event_date")
    rows = latest_per_employee_date(df, binding).select(
        quoted(emp), quoted(date), unit_key(quoted(binding("business_unit"))).alias("unit")
    )
    present = rows.groupBy("unit", month_start(quoted(date)).alias("month")).agg(
        F.count_distinct(quoted(emp)).alias("employees")
    )
    terminations = separations.select(F.col("Employee_ID").alias(emp), F.col("Termination_Date").alias(date)).distinct()
    versions = rows.select(quoted(emp), quoted(date).alias("_seen"), "unit")
    at_exit = as_of_lookup(terminations, versions, emp, date, "_seen", ["unit"]).where(F.col("_seen").isNotNull())
    leavers = at_exit.groupBy("unit", month_start(quoted(date)).alias("month")).agg(
        F.count_distinct(quoted(emp)).alias("leavers")
    )
    joined = present.join(
        leavers, (present.month == leavers.month) & present.unit.eqNullSafe(leavers.unit), "left"
    ).select(present.unit, present.month, "employees", F.coalesce(leavers.leavers, F.lit(0)).alias("leavers"))
    return joined.select(
        "unit", "month", "employees", "leavers",
        safe_ratio(F.col("leavers").cast("double"), F.col("employees").cast("double")).alias("attrition_rate"),
    )
