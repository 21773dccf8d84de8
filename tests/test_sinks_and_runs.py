"""Table writers, keyed upserts, the scoring run and its run log."""

from __future__ import annotations

import uuid

import pytest
from golden import BINDING, golden
from pyspark.sql import functions as F

from workforce_analytics.operators import latest, scores
from workforce_analytics.plans import attempts, runs, scoring_run
from workforce_analytics.plans.profile import OUTPUT_KEYS, Profile
from workforce_analytics.sources import sinks
from workforce_analytics.sources.workspace import scratch_database


@pytest.fixture()
def database(spark):
    return scratch_database(spark, "t" + uuid.uuid4().hex[:6])


def test_overwrite_replaces_schema_and_append_checks_it(spark, database):
    target = f"{database}.t"
    spark.createDataFrame([(1, "x")], "id INT, `old note` STRING").write.saveAsTable(target)
    result = scores.attrition_risk(golden(spark), BINDING)
    sinks.write_table(result, target, "overwrite")
    assert spark.table(target).columns == result.columns and spark.table(target).count() == 7
    sinks.write_table(result, target, "append")
    assert spark.table(target).count() == 14
    with pytest.raises(Exception):
        sinks.write_table(result.withColumn("extra", F.lit(1)), target, "append")
    assert spark.table(target).count() == 14
    with pytest.raises(ValueError):
        sinks.write_table(result, target, "merge")


def test_partitioned_write_prunes_by_unit(spark, database):
    target = f"{database}.p"
    df = spark.createDataFrame([(1, "A "), (2, "a"), (3, None), (4, "A ")], "id INT, unit STRING")
    sinks.write_table(df, target, partition_by=["unit"])
    assert sorted(r["id"] for r in spark.table(target).where(F.col("unit") == "A ").collect()) == [1, 4]
    assert sorted(r["id"] for r in spark.table(target).collect()) == [1, 2, 3, 4]


def test_partitions_by_text_keep_every_text(spark, database):
    target = f"{database}.texts"
    rows = [(1, "A "), (2, "a"), (3, None), (4, ""), (5, "="), (6, "x/y=%20"), (7, "__HIVE_DEFAULT_PARTITION__"), (8, ""), (9, "null")]
    sinks.write_by_text(spark.createDataFrame(rows, "id INT, unit STRING"), target, "unit")
    assert sorted(map(tuple, spark.table(target).select("id", "unit").collect())) == rows
    for value in {unit for _, unit in rows}:
        read = sinks.rows_by_text(spark, target, "unit", value)
        assert sorted(map(tuple, read.collect())) == [r for r in rows if r[1] == value]
        assert "PartitionFilters: [(" in read._jdf.queryExecution().toString() or value is None


def test_merge_keeps_unmatched_and_null_keys(spark, database):
    target = f"{database}.m"
    old = spark.createDataFrame([(1, 1, "old"), (2, 1, "old"), (None, 1, "old")], "k INT, d INT, v STRING")
    new = spark.createDataFrame([(1, 1, "new"), (1, 1, "new2"), (None, 1, "new")], "k INT, d INT, v STRING")
    sinks.write_table(old, target)
    merged = sinks.merge_into(spark, target, new, ["k", "d"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(
        [(2, 1, "old"), (None, 1, "old"), (1, 1, "new"), (1, 1, "new2"), (None, 1, "new")], key=str
    )


def test_merges_rewrite_only_partitions_of_the_batch(spark, database):
    target = f"{database}.days"
    old = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (1, "b", 1), (1, None, 1)], "k INT, day STRING, v INT")
    new = spark.createDataFrame([(1, "a", 2), (3, "c", 2), (4, None, 2)], old.schema)
    sinks.write_table(old, target, partition_by=["day"])
    untouched = set(spark.table(target).where("day = 'b'").inputFiles())
    merged = sinks.merge_into(spark, target, new, ["k", "day"]).select(old.columns)
    want = {(1, "a", 2), (2, "a", 1), (1, "b", 1), (3, "c", 2), (1, None, 1), (4, None, 2)}
    assert set(map(tuple, merged.collect())) == want and merged.count() == 6
    newer = spark.createDataFrame([(1, "a", 3), (1, "a", 4)], old.schema)
    latest_rows = sinks.upsert_latest(spark, target, newer, ["k", "day"], [F.col("v").desc()]).select(old.columns)
    assert set(map(tuple, latest_rows.collect())) == want - {(1, "a", 2)} | {(1, "a", 4)}
    assert untouched and untouched <= set(spark.table(target).inputFiles())
    with pytest.raises(ValueError, match="merge key"):
        sinks.merge_into(spark, target, new, ["k"])


def test_upsert_latest_is_idempotent(spark, database, data_root):
    from workforce_analytics.plans import reports

    fact = reports.workforce(spark, str(data_root / "sf0.001"))
    target = f"{database}.u"
    before = fact.where(F.col("Load_Timestamp") < F.lit("2025-01-01T00:00:00+00:00").cast("timestamp"))
    after = fact.where(F.col("Load_Timestamp") >= F.lit("2025-01-01T00:00:00+00:00").cast("timestamp"))
    sinks.write_table(latest.latest_per_employee_date(before, include_open_positions=True), target)
    keys = ["Employee_ID", "Snapshot_Date"]
    first = sorted(map(tuple, sinks.upsert_latest(spark, target, after, keys, latest.load_order()).collect()))
    again = sorted(map(tuple, sinks.upsert_latest(spark, target, after, keys, latest.load_order()).collect()))
    whole = sorted(map(tuple, latest.latest_per_employee_date(fact, include_open_positions=True).collect()))
    assert first == again == whole


def _profile(database, **extra):
    outputs = {k: f"{database}.{k}" for k in OUTPUT_KEYS}
    return {"source": {"gold_hr_table": "golden_rows"}, "outputs": outputs, "column_mappings": dict(BINDING.mapping),
            "run_log": {"table": f"{database}.log", "tags": {"domain": "hr"}}, **extra}


def test_scoring_run_writes_seven_tables_and_logs(spark, database):
    golden(spark).createOrReplaceTempView("golden_rows")
    metrics = scoring_run.run_scoring(spark, _profile(database))
    assert metrics == {
        "source_row_count": 7.0, "attrition_row_count": 7.0, "demand_forecast_row_count": 5.0, "flight_risk_row_count": 7.0,
        "internal_mobility_row_count": 7.0, "dei_forecast_row_count": 5.0, "comp_anomaly_row_count": 7.0,
        "workforce_health_row_count": 3.0,
    }
    health = {r["business_unit"]: r["workforce_health_score"] for r in spark.table(f"{database}.workforce_health_table").collect()}
    assert health == {None: 44.0, "X": 74.49, "Y": 65.8}
    log = spark.table(f"{database}.log").collect()
    assert len(log) == 1 and log[0]["source_table"] == "golden_rows" and log[0]["tags"] == {"domain": "hr"}
    assert log[0]["metrics"]["workforce_health_row_count"] == 3.0
    # A second run in append mode doubles the tables; the log keeps both records.
    scoring_run.run_scoring(spark, _profile(database, write_mode="append"))
    assert spark.table(f"{database}.attrition_table").count() == 14 and spark.table(f"{database}.log").count() == 2


def test_run_checks_everything_before_writing(spark, database):
    golden(spark).createOrReplaceTempView("golden_rows")
    bad = _profile(database)
    bad["outputs"]["workforce_health_table"] = "no_such_db.health"
    with pytest.raises(ValueError, match="no_such_db"):
        scoring_run.run_scoring(spark, bad)
    assert not spark.catalog.tableExists(f"{database}.attrition_table")
    with pytest.raises(ValueError):
        Profile.from_mapping({**_profile(database), "use_cases": {"attrition": {"features": ["a", "b"], "weights": [1.0]}}})
    with pytest.raises(ValueError):
        Profile.from_mapping({"outputs": {}})


def test_switched_off_log_writes_nothing(spark, database):
    golden(spark).createOrReplaceTempView("golden_rows")
    profile = _profile(database)
    profile["run_log"]["enabled"] = False
    scoring_run.run_scoring(spark, profile)
    assert not spark.catalog.tableExists(f"{database}.log")


def test_star_run_counts_joined_rows(spark, sf_dir):
    out = {r["metric"]: r["row_count"] for r in runs.star_scoring_run(spark, sf_dir).collect()}
    joined = runs.source_sql(spark, sf_dir).count()
    assert out["source_row_count"] == joined == out["attrition_row_count"]


def test_failed_input_check_stops_before_writing(spark, database):
    # Made-up rows: one has no employee id.
    rows = golden(spark).union(golden(spark).limit(1).withColumn("employee_id", F.lit(None).cast("long")))
    rows.createOrReplaceTempView("golden_rows_with_gap")
    profile = _profile(database, validate_input=True)
    profile["source"] = {"gold_hr_table": "golden_rows_with_gap"}
    with pytest.raises(ValueError, match="1 rows have a NULL employee_id"):
        scoring_run.run_scoring(spark, profile)
    assert not spark.catalog.tableExists(f"{database}.attrition_table")


def test_missing_source_table_is_named(spark):
    from workforce_analytics.sources.tables import load_source, read_table

    with pytest.raises(ValueError, match="no_such_table"):
        read_table(spark, "no_such_table")
    golden(spark).createOrReplaceTempView("golden_rows")
    # A non-empty query wins over the table name; an empty one falls back to the table.
    assert load_source(spark, {"gold_hr_table": "golden_rows", "sql_query": "SELECT 1 AS one"}).columns == ["one"]
    assert load_source(spark, {"gold_hr_table": "golden_rows", "sql_query": "  "}).count() == 7


def test_error_mode_checks_every_target_first(spark, database):
    golden(spark).createOrReplaceTempView("golden_rows")
    spark.createDataFrame([(1,)], "x INT").write.saveAsTable(f"{database}.workforce_health_table")
    with pytest.raises(ValueError, match="exists"):
        scoring_run.run_scoring(spark, _profile(database, write_mode="error"))
    assert not spark.catalog.tableExists(f"{database}.attrition_table")


def _rows(spark, database):
    return {key: sorted(map(str, spark.table(f"{database}.{key}").drop(scoring_run.RUN_NUMBER).collect())) for key in OUTPUT_KEYS}


@pytest.mark.parametrize(("logged", "earlier_runs"), [(True, 1), (False, 0)])
def test_append_after_broken_runs_adds_rows_once(spark, database, logged, earlier_runs):
    golden(spark).createOrReplaceTempView("golden_rows")
    mapping = _profile(database, write_mode="append")
    mapping["run_log"]["enabled"] = logged
    profile = Profile.from_mapping(mapping)
    clean = {"attrition_table": 7, "demand_forecast_table": 5, "workforce_health_table": 3}
    for _ in range(earlier_runs):
        scoring_run.run_scoring(spark, profile)

    def break_off(key):
        if key == OUTPUT_KEYS[2]:
            assert not logged or attempts.attempts(spark, profile).where("status = 'started'").count() == 1
            raise InterruptedError

    with pytest.raises(InterruptedError):
        scoring_run.run_scoring(spark, profile, parallel_writes=1, on_written=break_off)
    assert scoring_run.run_scoring(spark, profile)["source_row_count"] == 7
    held = _rows(spark, database)
    assert {key: len(held[key]) for key in clean} == {key: n * (earlier_runs + 1) for key, n in clean.items()}
    if logged:
        states = [r["status"] for r in attempts.attempts(spark, profile).orderBy("started_at").collect()]
        assert states == ["finished", "failed", "finished"]
        assert sorted(len(r["metrics"]) for r in spark.table(f"{database}.log").collect()) == [0, 8, 8]
    else:
        assert not spark.catalog.tableExists(f"{database}.log_attempts")


def test_append_refuses_tables_that_end_with_different_runs(spark, database):
    golden(spark).createOrReplaceTempView("golden_rows")
    profile = Profile.from_mapping(_profile(database, write_mode="append"))
    for _ in range(2):
        scoring_run.run_scoring(spark, profile)
    spark.sql(f"DROP TABLE {database}.flight_risk_table")
    with pytest.raises(ValueError, match="different runs"):
        scoring_run.run_scoring(spark, profile)


def test_other_columns_are_refused_before_any_append(spark, database):
    golden(spark).createOrReplaceTempView("golden_rows")
    spark.createDataFrame([(1,)], "x INT").write.saveAsTable(f"{database}.workforce_health_table")
    with pytest.raises(ValueError, match="other columns"):
        scoring_run.run_scoring(spark, _profile(database, write_mode="append"))
    assert not spark.catalog.tableExists(f"{database}.attrition_table") and not spark.catalog.tableExists(f"{database}.log_attempts")
