"""Approximate reports stay within their error bounds; the classifier beats the rule score."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from workforce_analytics.operators import model, scores
from workforce_analytics.operators.latest import current_snapshots
from workforce_analytics.operators.regressions import Regression
from workforce_analytics.operators.retention import labelled_snapshots
from workforce_analytics.plans import reports


def test_approx_distinct_within_bounds(spark, sf_dir):
    fact = reports.workforce(spark, sf_dir)
    exact = (
        fact.where(F.col("Snapshot_Date").isNotNull())
        .groupBy("HR_Sector", F.trunc("Snapshot_Date", "month").alias("month"))
        .agg(F.count_distinct("Employee_ID").alias("exact"))
    )
    approx = reports.approx_distinct_employees_by_unit_month(spark, sf_dir)
    joined = approx.join(exact, [approx.HR_Sector.eqNullSafe(exact.HR_Sector), approx.month == exact.month], "full")
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        if r["exact"] <= 10:
            assert r["approx_employees"] == r["exact"]
        else:
            assert abs(r["approx_employees"] - r["exact"]) <= round(0.05 * r["exact"])


def test_pay_quantiles_rank_error(spark, sf_dir):
    fact = reports.workforce(spark, sf_dir).where(F.col("GS").isNotNull() & F.col("Wage").isNotNull())
    pays = {}
    for r in fact.select("GS", F.col("Wage").cast("double").alias("w")).collect():
        pays.setdefault(r["GS"], []).append(r["w"])
    out = reports.pay_quantiles_by_band(spark, sf_dir).collect()
    assert {r["GS"] for r in out} == set(pays)
    for r in out:
        values = pays[r["GS"]]
        n = len(values)
        assert r["paid_rows"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            # Repeated pay holds several ranks; one of them has to be close.
            first, last = sum(v < r[col] for v in values) + 1, sum(v <= r[col] for v in values)
            assert first <= (q + 0.01) * n + 1 and last >= (q - 0.01) * n, (r["GS"], col)
            assert r[col] in values


def test_classifier_beats_rule_score(spark, data_root):
    sf = str(data_root / "sf0.1")
    out = reports.attrition_model_train(spark, sf).withColumn("label", F.col("left_90d").cast("double"))
    assert out.where((F.col("leave_probability") < 0) | (F.col("leave_probability") > 1)).count() == 0
    fact = reports.workforce(spark, sf)
    rows = labelled_snapshots(fact, reports.separations(spark, sf), 90, "left_90d")
    rows = rows.where(F.col("Snapshot_Date").between("2025-10-01", "2026-09-30"))
    assert out.count() == rows.count()
    rule = rows.select(F.col("left_90d").cast("double").alias("label"), scores.attrition_columns(rows)["risk_90_days"].alias("s"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model_auc = evaluator.setRawPredictionCol("leave_probability").evaluate(out)
    rule_auc = evaluator.setRawPredictionCol("s").evaluate(rule)
    assert model_auc >= 0.62 and model_auc >= rule_auc + 0.05, (model_auc, rule_auc)


def test_every_current_employee_gets_a_probability(spark, sf_dir):
    out = reports.attrition_model_score(spark, sf_dir)
    people = current_snapshots(reports.workforce(spark, sf_dir)).select("Employee_ID", "Snapshot_Date")
    assert out.count() == people.count() and people.exceptAll(out.select("Employee_ID", "Snapshot_Date")).count() == 0
    assert out.where("leave_probability BETWEEN 0 AND 1").count() == out.count()


def test_tuning_validates_after_training(spark, sf_dir):
    assert model.validation_folds(dt.date(2025, 6, 30), 2, 3) == [
        (dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 6, 1)),
        (dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 3, 1)),
    ]
    fact, separations = reports.workforce(spark, sf_dir), reports.separations(spark, sf_dir)
    rows = model.time_ordered_tuning(fact, separations, folds=2, reg_params=(0.01, 1.0), elastic_nets=(0.0,)).collect()
    assert [r["reg_param"] for r in rows] == [0.01, 1.0] and [r["chosen"] for r in rows].count(True) == 1
    assert all(0 <= r["min_auc"] <= r["mean_auc"] <= r["max_auc"] <= 1 for r in rows)
    assert max(rows, key=lambda r: r["mean_auc"])["chosen"]


def test_feature_drift_properties(spark, sf_dir):
    fact = reports.workforce(spark, sf_dir)
    out = reports.feature_drift_psi(spark, sf_dir)
    first = fact.agg(F.min(F.trunc("Snapshot_Date", "month"))).first()[0]
    reference = out.where(F.col("month") == first).collect()
    assert len(reference) == 8 and all(abs(r["psi"]) < 1e-12 for r in reference)
    assert out.where(F.col("psi") < 0).count() == 0
    dated = fact.where(F.col("Snapshot_Date").isNotNull()).count()
    assert out.agg(F.sum("rows")).first()[0] == 8 * dated


def test_only_better_models_are_promoted(spark, data_root, tmp_path):
    fact, separations = reports.workforce(spark, str(data_root / "sf0.001")), reports.separations(spark, str(data_root / "sf0.001"))
    days = [dt.date(2025, 6, 30), dt.date(2026, 3, 31), dt.date(2023, 3, 31)]
    rows = model.quarterly_refresh(fact, separations, days, str(tmp_path)).collect()
    assert [r["refresh_date"] for r in rows] == sorted(days)
    assert tuple(rows[0])[1:] == (0, 0, 0, None, None, False)  # nothing to learn from yet
    assert rows[1]["promoted"] and rows[1]["current_auc"] is None
    assert rows[2]["promoted"] == (rows[2]["new_auc"] > rows[2]["current_auc"])
    assert {path.name for path in tmp_path.iterdir()} == {str(r["refresh_date"]) for r in rows if r["promoted"]}
    assert all(Regression.load(spark, str(path)).inputs for path in tmp_path.iterdir())
