"""The seven operators on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from golden import BINDING, golden
from pyspark.sql import functions as F

from workforce_analytics.operators import health, scores, trends


def by_id(rows, key="employee_id"):
    return [tuple(r) for r in rows]


def test_attrition_risk(spark):
    out = scores.attrition_risk(golden(spark), BINDING).select(
        "risk_30_days", "risk_60_days", "risk_90_days", "attrition_risk_bucket"
    )
    assert [tuple(r) for r in out.collect()] == [
        (60.66, 67.4, 74.14, "Medium"),
        (67.5, 75.0, 82.5, "High"),
        (0.0, 0.0, 0.0, "Low"),
        (40.77, 45.3, 49.83, "Medium"),
        (0.0, 0.0, 0.0, "Low"),
        (100.0, 100.0, 100.0, "High"),
        (0.0, 0.0, 0.0, "Low"),
    ]


def test_flight_risk(spark):
    out = scores.flight_risk(golden(spark), BINDING).select("flight_risk_score", "flight_risk_band")
    assert [tuple(r) for r in out.collect()] == [
        (94.0, "High"),
        (55.0, "Medium"),
        (3.0, "Low"),
        (72.0, "High"),
        (15.0, "Low"),
        (27.0, "Low"),
        (0.0, "Low"),
    ]


def test_internal_mobility(spark):
    out = scores.internal_mobility(golden(spark), BINDING).select("recommended_role", "mobility_confidence")
    assert [tuple(r) for r in out.collect()] == [
        ("Eng - Senior", 1.0),
        ("Eng", 1.0),
        ("Ops - Lead", 0.52),
        ("Ops", 1.0),
        ("Fin", 1.0),
        (None, 1.0),
        ("Fin", 0.14),
    ]


def test_monthly_forecasts(spark):
    demand = trends.demand_forecast(golden(spark), BINDING).orderBy(F.col("forecast_month").asc_nulls_first())
    dei = trends.diversity_forecast(golden(spark), BINDING).orderBy(F.col("forecast_month").asc_nulls_first())
    months = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)]
    assert [tuple(r) for r in demand.collect()] == list(
        zip(months, [2.0, 1.5, 50.0, 100.0, 10.0], [2.0, 2.0, 18.0, 51.0, 54.0])
    )
    assert [tuple(r) for r in dei.collect()] == list(
        zip(months, [1.0, 0.625, 0.375, 0.25, 0.125], [1.01, 0.8206, 0.6733, 0.4208, 0.2525])
    )


def test_single_pass_health_on_golden_rows(spark):
    out = {r["business_unit"]: r["workforce_health_score"] for r in health.workforce_health_from_snapshot(golden(spark), BINDING).collect()}
    assert out == {None: 44.0, "X": 74.49, "Y": 65.8}
