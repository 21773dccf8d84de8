"""The physical plans have the shape the operators are designed for."""

from __future__ import annotations

import pytest

from workforce_analytics.plans import reports, runs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_scores_do_not_shuffle(spark, sf_dir):
    for name in ("attrition_risk", "flight_risk", "internal_mobility"):
        text = plan(getattr(reports, name)(spark, sf_dir))
        assert "Exchange" not in text, name
        assert "Python" not in text, name


def test_no_python_evaluation_anywhere(spark, sf_dir):
    for name in ("workforce_health", "compensation_anomaly", "point_in_time_employee_join", "tenure_survival_curve"):
        assert "EvalPython" not in plan(getattr(reports, name)(spark, sf_dir)), name


def test_latest_rows_limit_before_the_shuffle(spark, sf_dir):
    text = plan(reports.latest_snapshot_per_employee(spark, sf_dir))
    assert "WindowGroupLimit" in text


def test_band_statistics_are_broadcast(spark, sf_dir):
    text = plan(reports.compensation_anomaly(spark, sf_dir))
    assert "BroadcastHashJoin" in text


def test_rows_are_not_gathered_by_pay_band(spark, sf_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = plan(reports.compensation_anomaly(spark, sf_dir))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_health_has_no_pairwise_join(spark, sf_dir):
    text = plan(reports.workforce_health(spark, sf_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filters_reach_the_scan(spark, sf_dir):
    text = reports.history_filter(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Snapshot_Date), GreaterThanOrEqual(Snapshot_Date" in text


def test_building_reports_starts_no_job(spark, sf_dir):
    tracker, group = spark.sparkContext.statusTracker(), "building"
    reports.workforce(spark, sf_dir)
    tables = spark.sparkContext
    tables.setJobGroup(group, "plans only")
    for name in ("compensation_anomaly", "compensation_as_of_join", "orphan_compensation_rows"):
        getattr(reports, name)(spark, sf_dir)
    jobs = tracker.getJobIdsForGroup(group)
    tables.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 5  # Spark reads the schema of each Parquet table
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_merge_with_a_small_batch_does_not_shuffle_the_target(spark, sf_dir):
    from workforce_analytics.sources.sinks import merge_rows

    fact = reports.workforce(spark, sf_dir)
    # A made-up batch of one corrected row.
    batch = fact.limit(1)
    text = plan(merge_rows(fact, batch, ["Employee_ID", "Snapshot_Date"]))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


@pytest.mark.parametrize("query", [reports.star_snapshot, runs.source_sql])
def test_star_join_moves_whole_workforce_rows_once(spark, sf_dir, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = plan(query(spark, sf_dir)).splitlines()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [above for above, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in above and "Attr_tenure" in below]
    assert len([line for line in moved if "Job_Code" not in line]) == 1, moved  # the job catalogue is small and broadcast by default


def test_merge_does_not_gather_a_table_by_its_partitions(spark, sf_dir):
    from workforce_analytics.sources.sinks import touched_partitions, write_table

    fact = reports.workforce(spark, sf_dir)
    write_table(fact, "merged_by_date", partition_by=["Snapshot_Date"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = plan(touched_partitions(spark, "merged_by_date", fact.where("Record_ID % 7 = 0")))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
