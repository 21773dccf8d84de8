"""Edge cases of the scoring operators, on small rows made up for the tests."""

from __future__ import annotations

import pytest
from golden import BINDING, golden
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, coerce_to_double, ensure_columns
from workforce_analytics.operators import scores
from workforce_analytics.plans.profile import Profile


def test_absent_engagement_counts_zero(spark):
    df = spark.createDataFrame([(1, "0", 0, 0)], "Employee_ID long, Potential string, Eligibility_for_Scorecard_Flag int, Attr_OV_Talent_Development int")
    row = scores.flight_risk(df).first()
    assert row["flight_risk_score"] == 30.0 and row["Attr_OV_Engagement"] == 0.0


def test_nan_feature_gives_full_risk(spark):
    df = spark.createDataFrame([(1, float("nan"))], "Employee_ID long, Attr_rating_high double")
    row = scores.attrition_risk(df).first()
    assert (row["risk_30_days"], row["risk_60_days"], row["risk_90_days"], row["attrition_risk_bucket"]) == (100.0, 100.0, 100.0, "High")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_that_is_not_a_number_is_null(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(1, "Y", "2.5"), (2, "1", None)], "Employee_ID long, Potential string, Wage string")
        coerced = coerce_to_double(df, ["Potential", "Wage"]).orderBy("Employee_ID").collect()
        assert [(r["Potential"], r["Wage"]) for r in coerced] == [(None, 2.5), (1.0, None)]
        flight = scores.flight_risk(df).orderBy("Employee_ID").collect()
        # Engagement is absent here, so it counts 0 and adds 30 points.
        assert [r["flight_risk_score"] for r in flight] == [30.0, 55.0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_names_resolve_like_spark(spark):
    df = spark.createDataFrame([(1, 5.0, 7.0)], "Employee_ID long, Wage double, `a.b` double")
    # ``wage`` finds ``Wage``: the column is not added again and its values are used.
    assert ensure_columns(df, ["wage", "a.b", "new"]).columns == ["Employee_ID", "Wage", "a.b", "new"]
    binding = ColumnBinding({"employee_id": "Employee_ID", "tenure_months": "a.b"})
    row = scores.attrition_risk(df, binding, features=["tenure_months"], weights=[1.0]).first()
    assert row["risk_60_days"] == 7.0


def test_unequal_features_and_weights_are_rejected(spark):
    df = golden(spark)
    with pytest.raises(ValueError, match="pair one to one"):
        scores.attrition_risk(df, BINDING, weights=[1.0] * 7)
    with pytest.raises(ValueError):
        Profile.from_mapping({"source": {"gold_hr_table": "t"}, "outputs": {}})


def test_thresholds_are_inclusive(spark):
    df = spark.createDataFrame([(1, 75.0), (2, 40.0), (3, 39.99)], "Employee_ID long, Attr_tenure double")
    got = scores.attrition_risk(df, features=["tenure_months"], weights=[1.0]).orderBy("Employee_ID").collect()
    assert [r["attrition_risk_bucket"] for r in got] == ["High", "Medium", "Low"]


def test_risk_laws_and_row_counts(spark, sf_dir):
    from workforce_analytics.plans import reports

    out = reports.attrition_risk(spark, sf_dir)
    bad = out.where(
        ~((F.col("risk_30_days") >= 0) & (F.col("risk_30_days") <= F.col("risk_60_days"))
          & (F.col("risk_60_days") <= F.col("risk_90_days")) & (F.col("risk_90_days") <= 100))
    )
    assert bad.count() == 0
    assert out.count() == reports.workforce(spark, sf_dir).count()


def test_gold_binding_names_the_strict_columns():
    assert GOLD_BINDING("hiring_velocity_score") == GOLD_BINDING("promotion_count_12m") == "Attr_prmtn"
    assert GOLD_BINDING("unmapped_role") == "unmapped_role"


def test_attrition_drivers_ties_and_nan(spark):
    df = spark.createDataFrame(
        [
            (1, 1, 1.0, 1.0, None),           # tenure and absence both contribute 0.6: tenure comes first
            (2, 2, 1.0, 0.0, float("nan")),   # a NaN rating counts as the largest contribution
            (3, 3, 0.0, 0.0, 5.0),            # nothing above 0
        ],
        "Record_ID long, Employee_ID long, Attr_tenure double, HC_Total_Days_On_Leave double, Attr_rating_high double",
    )
    out = {r["Record_ID"]: (r["top_driver"], r["top_contribution"]) for r in scores.attrition_drivers(df).collect()}
    assert out[1] == ("Attr_tenure", pytest.approx(0.6))
    assert out[2][0] == "Attr_rating_high" and out[2][1] != out[2][1]
    assert out[3] == (None, None)
