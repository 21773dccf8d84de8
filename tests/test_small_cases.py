"""Hand-computed answers on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from workforce_analytics.operators import headcount, history, quality, retention
from workforce_analytics.plans import reports
from workforce_analytics.sources import star

D = dt.date
SCHEMA = "Record_ID long, Employee_ID long, Snapshot_Date date, HR_Sector string, Load_Timestamp timestamp"
SEPS = "Separation_ID long, Employee_ID long, Termination_Date date, Termination_Reason string, Regretted_Flag boolean, Record_Created timestamp"


def facts(spark, rows):
    out = []
    for i, (emp, day, unit) in enumerate(rows):
        load = None if day is None else dt.datetime.combine(day, dt.time(1)) + dt.timedelta(days=1)
        out.append((i + 1, emp, day, unit, load or dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(out, SCHEMA)


def seps(spark, rows):
    return spark.createDataFrame(
        [(i + 1, emp, day, "Voluntary", True, dt.datetime.combine(day, dt.time(9))) for i, (emp, day) in enumerate(rows)], SEPS
    )


def test_kaplan_meier_by_hand(spark):
    # Unit A: four people; times 10 (leaves), 20 (still there), 30 (leaves), 30 (leaves).
    rows = [
        (1, D(2024, 1, 1), "A"), (1, D(2024, 1, 5), "A"),
        (2, D(2024, 1, 1), "A"), (2, D(2024, 1, 21), "A"),
        (3, D(2024, 1, 1), "A"), (4, D(2024, 1, 1), " a"),
    ]
    out = retention.tenure_survival_curve(
        facts(spark, rows), seps(spark, [(1, D(2024, 1, 11)), (3, D(2024, 1, 31)), (4, D(2024, 1, 31)), (4, D(2023, 1, 1))])
    )
    assert [tuple(r) for r in out.orderBy("days").collect()] == [("a", 10, 4, 1, 0.75), ("a", 30, 2, 2, 0.0)]


def test_cohort_retention_by_hand(spark):
    # Employee 1 is there from the first month (left out); 2 and 3 join in February.
    rows = [
        (1, D(2024, 1, 31), "A"), (1, D(2024, 2, 29), "A"), (2, D(2024, 2, 29), "A"), (3, D(2024, 2, 29), "A"),
        (2, D(2024, 3, 31), "A"), (2, D(2024, 4, 30), "A"), (3, D(2024, 4, 15), "A"), (99999999, D(2024, 5, 31), "A"),
    ]
    out = retention.cohort_retention(facts(spark, rows))
    got = [(r["cohort_month"], r["months_after"], r["cohort_size"], r["retained"], r["retention"]) for r in out.orderBy("months_after").collect()]
    assert got == [
        (D(2024, 2, 1), 1, 2, 1, 0.5),
        (D(2024, 2, 1), 2, 2, 2, 1.0),
        (D(2024, 2, 1), 3, 2, 0, 0.0),
    ]


def test_unit_moves_ignore_spelling_and_missing_units(spark):
    rows = [
        (1, D(2024, 1, 31), "Sales"), (1, D(2024, 2, 29), "sales "), (1, D(2024, 3, 31), None),
        (1, D(2024, 4, 30), "Ops"), (2, D(2024, 1, 31), "Ops"), (2, D(2024, 2, 29), "Sales"),
    ]
    out = history.unit_transfer_flows(facts(spark, rows))
    assert sorted(tuple(r) for r in out.collect()) == [("ops", "sales", 1, 1), ("sales", "ops", 1, 1)]


def test_leave_labels_at_the_edges(spark):
    rows = [(1, D(2024, 1, 1), "A"), (2, D(2024, 1, 1), "A"), (3, D(2024, 1, 1), "A")]
    terms = [(1, D(2024, 3, 1)), (2, D(2024, 1, 1)), (3, D(2024, 3, 2))]
    out = retention.labelled_snapshots(facts(spark, rows), seps(spark, terms), 60, "left_60d")
    # 2024-03-01 is exactly 60 days later; a same-day termination is not "after".
    assert {r["Employee_ID"]: r["left_60d"] for r in out.collect()} == {1: 1, 2: 0, 3: 0}


def test_late_arrivals_and_the_null_month(spark):
    df = spark.createDataFrame(
        [
            (1, 1, D(2024, 1, 31), "A", dt.datetime(2024, 2, 8, 23, 0)),
            (2, 1, D(2024, 1, 31), "A", dt.datetime(2024, 2, 7, 0, 0)),
            (3, 1, None, "A", dt.datetime(2024, 2, 7, 0, 0)),
        ],
        SCHEMA,
    )
    out = {r["snapshot_month"]: tuple(r)[1:] for r in quality.late_arrival_report(df).collect()}
    assert out == {D(2024, 1, 1): (2, 1, 8), None: (1, None, None)}


def test_open_positions_and_fte(spark):
    df = spark.createDataFrame(
        [
            (1, 7, D(2024, 1, 31), "A", dt.datetime(2024, 2, 1), 1.0),
            (2, 7, D(2024, 1, 31), "a ", dt.datetime(2024, 2, 9), 0.5),
            (3, 99999999, D(2024, 1, 31), "A", dt.datetime(2024, 2, 1), 1.0),
            (4, 99999999, D(2024, 1, 31), "A", dt.datetime(2024, 2, 1), 1.0),
            (5, None, D(2024, 1, 15), "A", dt.datetime(2024, 2, 1), 1.0),
        ],
        SCHEMA + ", FTE_Factor double",
    )
    row = headcount.distinct_headcount_by_unit_month(df).first()
    assert tuple(row) == ("a", D(2024, 1, 1), 1, 2, pytest.approx(0.5))


def test_derived_dates_match_explicit_ones(spark, sf_dir):
    from pyspark.sql import functions as F

    from workforce_analytics.plans import reports

    fact = reports.workforce(spark, sf_dir)
    latest_day = fact.agg(F.max("Snapshot_Date")).first()[0]
    assert reports.history_filter(spark, sf_dir).count() == reports.history_filter(spark, sf_dir, dt.date.today()).count()
    seps = reports.separations(spark, sf_dir)
    until = dt.date(latest_day.year, latest_day.month, 1) - dt.timedelta(days=1)
    until = dt.date(until.year, until.month, 1) - dt.timedelta(days=1)
    explicit = sorted(map(tuple, retention.attrition_backtest(fact, seps, until=until).collect()))
    assert sorted(map(tuple, retention.attrition_backtest(fact, seps).collect())) == explicit


def test_drift_of_a_shifted_feature(spark):
    """One of the second month's four values moves from the lower of two bins to the upper one."""
    import math

    from workforce_analytics.operators.drift import feature_drift_psi

    rows = [(D(2024, 1, 31), float(v)) for v in (1, 2, 3, 4)] + [(D(2024, 2, 29), float(v)) for v in (1, 3, 3, 4)]
    frame = spark.createDataFrame(rows, "Snapshot_Date date, Attr_tenure double")
    got = {r["month"].month: r["psi"] for r in feature_drift_psi(frame, features=["tenure_months"], bins=2).collect()}
    assert got[1] == pytest.approx(0)
    assert got[2] == pytest.approx((0.25 - 0.5) * math.log(0.25 / 0.5) + (0.75 - 0.5) * math.log(0.75 / 0.5))


def test_grades_differ_beyond_case_and_white_space(spark):
    # Made-up grades of one employee and date.
    fact = spark.sql("SELECT 1L AS Employee_ID, DATE'2024-01-31' AS Snapshot_Date, explode(array('g7', 'G8')) AS GS")
    pay = spark.sql("SELECT 1L AS Employee_ID, DATE'2024-01-31' AS Snapshot_Date, 'G7\\t' AS Supervisory_Current_Position_Pay_Grade")
    found = history.comp_grade_mismatch(fact, pay).collect()
    assert [(r["workforce_grade"], r["pairs"]) for r in found] == [("G8", 1)]


def test_small_groups_are_counted_exactly(spark):
    fact = spark.range(40_000).selectExpr("id AS Employee_ID", "CAST(id % 4000 AS STRING) AS HR_Sector", "DATE'2024-01-31' AS Snapshot_Date")
    counts = headcount.approx_distinct_employees_by_unit_month(fact).groupBy("approx_employees").count().collect()
    assert [tuple(r) for r in counts] == [(10, 4000)]


def test_star_join_of_people_open_positions_and_missing_keys(spark, sf_dir):
    first, second = D(2024, 1, 31), D(2024, 2, 29)
    rows = [(1, first), (1, second), (1, None), (99999999, first), (99999999, second), (99999999, None), (None, first)]
    schema = reports.workforce(spark, sf_dir).select("Employee_ID", "Snapshot_Date", "Wage").schema
    fact = spark.createDataFrame([(*row, None) for row in rows], schema)
    others = [c for c in reports.workforce(spark, sf_dir).columns if c not in fact.columns]
    fact = fact.selectExpr("*", *[f"NULL AS {c}" for c in others])
    pay = "Employee_ID long, Snapshot_Date date, Base_Pay_Amount double, Supervisory_Current_Position_Pay_Grade string"
    pays = spark.createDataFrame([(1, first, 10.0, "A"), (1, first, 11.0, "A"), (99999999, second, 20.0, "B")], pay)
    people = spark.createDataFrame([(1,), (99999999,), (99999999,)], "Employee_ID long")
    out = star.star_snapshot(fact, pays, people, spark.createDataFrame([], "ID long, Job_Family string"))
    got = Counter(map(tuple, out.select("employee_id", "snapshot_date", "compensation_amount").collect()))
    open_positions = [(99999999, first, None), (99999999, second, 20.0), (99999999, None, None)]
    assert got == Counter(
        [(1, first, 10.0), (1, first, 11.0), (1, second, None), (1, None, None), *open_positions, *open_positions, (None, first, None)]
    )
