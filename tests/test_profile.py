"""Profiles resolve per-use-case column keys through the column mapping."""

from __future__ import annotations

import pytest
from golden import BINDING, golden
from pyspark.sql import functions as F

from workforce_analytics.plans.profile import OUTPUT_KEYS, Profile
from workforce_analytics.plans.scoring_run import compute_results


def _raw(**extra):
    return {
        "source": {"gold_hr_table": "t"},
        "outputs": {k: f"db.{k}" for k in OUTPUT_KEYS},
        "column_mappings": {"employee_id": "emp", "event_date": "day", "engagement_alt": "survey_score"},
        **extra,
    }


def test_use_case_keys_rebind_roles():
    profile = Profile.from_mapping(_raw(use_cases={"flight_risk": {"engagement_col": "engagement_alt"}}))
    assert profile.binding("flight_risk")("engagement_score") == "survey_score"
    assert profile.binding("workforce_health_score")("engagement_score") == "engagement_score"
    assert profile.binding()("event_date") == "day" and profile.source_table == "t"


def test_rejected_profiles():
    with pytest.raises(ValueError, match="outputs lack"):
        Profile.from_mapping({**_raw(), "outputs": {"attrition_table": "a"}})
    with pytest.raises(ValueError, match="distinct"):
        Profile.from_mapping({**_raw(), "outputs": {k: "db.same" for k in OUTPUT_KEYS}})
    with pytest.raises(ValueError, match="write mode"):
        Profile.from_mapping(_raw(write_mode="merge"))
    with pytest.raises(ValueError, match="health weights lack"):
        Profile.from_mapping(_raw(use_cases={"workforce_health_score": {"weights": {"attrition": 1.0}}}))
    assert Profile.from_mapping(_raw(source={"sql_query": "SELECT 1"})).source_table == "unknown"


def test_rebound_engagement_changes_only_flight_risk(spark):
    base = golden(spark).withColumn("survey_score", F.lit(100.0))
    raw = {
        "source": {"gold_hr_table": "t"},
        "outputs": {k: f"db.{k}" for k in OUTPUT_KEYS},
        "column_mappings": {**BINDING.mapping, "engagement_alt": "survey_score"},
        "use_cases": {"flight_risk": {"engagement_col": "engagement_alt"}},
    }
    results = compute_results(base, Profile.from_mapping(raw))
    flight = [r["flight_risk_score"] for r in results["flight_risk_table"].collect()]
    # Engagement 100 leaves only the flag points.
    assert flight == [70.0, 25.0, 0.0, 45.0, 0.0, 0.0, 0.0]
    risks = [r["risk_60_days"] for r in results["attrition_table"].collect()]
    assert risks == [67.4, 75.0, 0.0, 45.3, 0.0, 100.0, 0.0]
    # Bindings differ between use cases here, so the health score is built from the results.
    health = {r["business_unit"]: r["workforce_health_score"] for r in results["workforce_health_table"].collect()}
    assert set(health) == {None, "X", "Y"}


def test_output_cannot_be_the_source():
    raw = _raw()
    raw["outputs"]["attrition_table"] = "t"
    with pytest.raises(ValueError, match="also the source"):
        Profile.from_mapping(raw)
