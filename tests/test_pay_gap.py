"""The adjusted pay gap equals a regression over single employees."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from workforce_analytics.operators.current import with_demographics
from workforce_analytics.functions.columns import GOLD_BINDING
from workforce_analytics.operators.pay_gap import adjusted_pay_gap
from workforce_analytics.plans import reports

FACT = (
    "Employee_ID LONG, Snapshot_Date DATE, Load_Timestamp TIMESTAMP, Record_ID LONG, Wage DOUBLE, GS STRING, Employee_Function STRING, "
    "Attr_tenure DOUBLE"
)
PEOPLE = "Employee_ID LONG, Snapshot_Date DATE, Email_Address STRING, Gender STRING, Ethnicity STRING"
DAY = dt.date(2025, 1, 31)


def regression(rows):
    """Gap and standard error from the full design matrix, one row an employee."""
    y = np.log([float(r["Wage"]) for r in rows])
    woman = np.array([r["gender"] == "F" for r in rows], float)
    x = [woman, np.ones(len(y)), np.array([r["Attr_tenure"] for r in rows])]
    for name in ("GS", "Employee_Function"):
        values = [r[name] for r in rows]
        x += [np.array([v == level for v in values], float) for level in sorted(set(values))]
    x = np.column_stack(x)
    inverse = np.linalg.pinv(x.T @ x)
    b = inverse @ x.T @ y
    noise = np.sum((y - x @ b) ** 2) / (len(y) - np.linalg.matrix_rank(x))
    return 100 * (1 - math.exp(b[0])), math.sqrt(noise * inverse[0, 0])


def test_equals_regression_over_employees(spark, sf_dir):
    fact, people = reports.workforce(spark, sf_dir), reports.employees(spark, sf_dir)
    rows = [
        r for r in with_demographics(fact, people, GOLD_BINDING).collect()
        if r["gender"] in ("F", "M") and r["Wage"] and r["Wage"] > 0 and None not in (r["GS"], r["Employee_Function"], r["Attr_tenure"])
        and not math.isnan(r["Attr_tenure"])
    ]
    out = adjusted_pay_gap(fact, people).first()
    assert (out["employees"], out["women"]) == (len(rows), sum(r["gender"] == "F" for r in rows))
    assert (out["adjusted_gap_pct"], out["std_error"]) == pytest.approx(regression(rows), rel=1e-6)


def gap(spark, rows):
    fact = [(i, DAY, dt.datetime(2025, 2, 1), i, w, g, f, t) for i, (_, w, g, f, t) in enumerate(rows)]
    people = [(i, DAY, None, r[0], None) for i, r in enumerate(rows)]
    return tuple(adjusted_pay_gap(spark.createDataFrame(fact, FACT), spark.createDataFrame(people, PEOPLE)).first())


def test_cases_without_an_answer(spark):
    assert gap(spark, [("M", 10.0, "G1", "x", 1.0)]) == (1, 0, None, None, None)
    assert gap(spark, [("M", None, "G1", "x", 1.0)]) == (0, 0, None, None, None)
    # Made-up pay: grade tells gender, so nothing is left to compare.
    assert gap(spark, [("F", 90.0, "G1", "x", 1.0), ("M", 100.0, "G2", "x", 1.0)]) == (2, 1, pytest.approx(10), None, None)
    # Two people and two regressors leave no freedom for an error.
    assert gap(spark, [("F", 90.0, "G1", "x", 1.0), ("M", 100.0, "G1", "x", 1.0)]) == (2, 1, pytest.approx(10), pytest.approx(10), None)
