"""Linear-work operators agree with brute-force pairings on the odd-rows tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import _close
from workforce_analytics.operators import history, retention, scores
from workforce_analytics.plans import reports


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_health_means_equal_the_pairwise_join(spark, odd_dir):
    base = reports.workforce(spark, odd_dir)
    attrition = scores.attrition_risk(base)
    pairs = attrition.select("Employee_ID", "risk_60_days").join(base.select("Employee_ID", "HR_Sector"), "Employee_ID")
    brute = pairs.groupBy("HR_Sector").agg(F.avg("risk_60_days").alias("a")).where(F.col("HR_Sector").isNotNull())
    fast = reports.workforce_health(spark, odd_dir).select("HR_Sector", F.col("avg_attrition_risk").alias("a"))
    want = dict(rows_of(brute, ["HR_Sector", "a"]))
    got = dict(rows_of(fast, ["HR_Sector", "a"]))
    assert got.pop(None) is None
    assert set(got) == set(want)
    assert all(_close(got[k], want[k], 1e-9) for k in want)


def test_as_of_compensation_equals_range_join(spark, odd_dir):
    fact = reports.workforce(spark, odd_dir)
    comp = reports.compensation_facts(spark, odd_dir)
    fast = history.compensation_as_of_join(fact, comp)
    pay = history.pay_by_date(comp)
    cand = fact.select("Record_ID", "Employee_ID", "Snapshot_Date").join(
        pay.select(F.col("Employee_ID"), F.col("Snapshot_Date").alias("pay_date"), "base_pay"), "Employee_ID", "left"
    ).where(F.col("pay_date").isNull() | (F.col("pay_date") <= F.col("Snapshot_Date")))
    best = cand.withColumn(
        "r", F.row_number().over(Window.partitionBy("Record_ID", "Employee_ID", "Snapshot_Date").orderBy(F.col("pay_date").desc_nulls_last()))
    ).where("r = 1")
    keys = fact.select("Record_ID", "Employee_ID", "Snapshot_Date")
    brute = keys.join(best.drop("r"), ["Record_ID", "Employee_ID", "Snapshot_Date"], "left")
    cols = ["Record_ID", "Employee_ID", "Snapshot_Date", "pay_date", "base_pay"]
    # Copies of a row share Record_ID; compare distinct rows.
    assert rows_of(fast.distinct(), cols) == rows_of(brute.distinct(), cols)


def test_leave_labels_equal_range_join(spark, odd_dir):
    fact = reports.workforce(spark, odd_dir)
    seps = reports.separations(spark, odd_dir)
    fast = retention.labelled_snapshots(fact, seps, 60, "left_60d").select("Employee_ID", "Snapshot_Date", "left_60d")
    rows = fast.select("Employee_ID", "Snapshot_Date")
    hits = rows.join(seps.select("Employee_ID", "Termination_Date"), "Employee_ID").where(
        (F.col("Termination_Date") > F.col("Snapshot_Date")) & (F.col("Termination_Date") <= F.date_add("Snapshot_Date", 60))
    ).select("Employee_ID", "Snapshot_Date").distinct().withColumn("left_60d", F.lit(1))
    brute = rows.join(hits, ["Employee_ID", "Snapshot_Date"], "left").fillna(0, ["left_60d"])
    cols = ["Employee_ID", "Snapshot_Date", "left_60d"]
    assert rows_of(fast, cols) == rows_of(brute, cols)
