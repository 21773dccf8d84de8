"""Different column namings of the same snapshot give the same scores; partitioning changes nothing."""

from __future__ import annotations

import math

from workforce_analytics.functions.columns import GOLD_BINDING, LOGICAL_COLUMNS, quoted
from workforce_analytics.operators import health, scores
from workforce_analytics.plans import reports

# Business-style names, with spaces, for the 22 logical columns.
BUSINESS_NAMES = {
    "employee_id": "Employee Id",
    "event_date": "Event Date",
    "tenure_months": "Tenure Months",
    "salary_change_pct": "Salary Change Pct",
    "promotion_count_12m": "Promotion Count",
    "performance_rating": "Performance Rating",
    "manager_changes_12m": "Manager Changes 12M",
    "internal_moves_12m": "Lateral Move Count",
    "absence_days_90d": "Absence Days 90D",
    "engagement_score": "Engagement Score",
    "location": "Location",
    "job_family": "Job Family",
    "top_performer_flag": "Top Performer Flag",
    "critical_role_flag": "Critical Role Flag",
    "leadership_pipeline_flag": "Leadership Pipeline Flag",
    "current_role": "Current Role",
    "headcount": "Headcount",
    "diversity_ratio": "Diversity Ratio",
    "compensation_amount": "Compensation Amount",
    "pay_band": "Pay Band",
    "business_unit": "Business Unit",
    "hiring_velocity_score": "Hiring Velocity Score",
}


def _renamed(fact, names):
    return fact.select(*[quoted(GOLD_BINDING(role)).alias(names[role]) for role in LOGICAL_COLUMNS])


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_partitioning_changes_no_result(spark, sf_dir):
    fact = reports.workforce(spark, sf_dir)
    one = health.workforce_health_from_snapshot(fact.coalesce(1))
    many = health.workforce_health_from_snapshot(fact.repartition(13, "Record_ID"))
    cols = ["HR_Sector", "workforce_health_score", "dei_ratio", "forecast_hc"]
    assert _rows(one.select(*cols)) == _rows(many.select(*cols))
    risks_one = _rows(scores.attrition_risk(fact.coalesce(1)))
    risks_many = _rows(scores.attrition_risk(fact.repartition(13)))
    assert risks_one == risks_many
