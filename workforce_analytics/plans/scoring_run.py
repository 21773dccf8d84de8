"""The daily scoring run: read the snapshot, compute seven results, write seven tables, log the run.

Row counts come from ``Observation`` metrics collected by the writes themselves, so the run
does not scan anything again to count it.  A SQL source (such as the star-schema join) is
written once to the shared work folder and every result reads that copy, so the joins run
once instead of once per result.

The seven tables are partitioned by the number of the run that wrote the rows.  A run that appends takes the number
after the last one that all seven tables hold.  So after a run that broke off, the next takes the same
number and replaces the partitions that the broken one had written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.operators import compensation, health, scores, trends
from workforce_analytics.functions.columns import LOGICAL_COLUMNS
from workforce_analytics.operators.quality import validate_input
from workforce_analytics.plans import attempts
from workforce_analytics.plans.profile import OUTPUT_KEYS, Profile
from workforce_analytics.sources.sinks import overwrite_partition, stage, write_table
from workforce_analytics.sources.tables import load_source

# Name of each result in the run's row counts, by output key.
METRIC_NAMES = {
    "attrition_table": "attrition",
    "demand_forecast_table": "demand_forecast",
    "flight_risk_table": "flight_risk",
    "internal_mobility_table": "internal_mobility",
    "dei_forecast_table": "dei_forecast",
    "comp_anomaly_table": "comp_anomaly",
    "workforce_health_table": "workforce_health",
}

# Partition column of the seven tables.
RUN_NUMBER = "scoring_run"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("write_mode", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def compute_results(source: DataFrame, profile: Profile) -> dict[str, DataFrame]:
    """The seven lazy results of a profile over ``source``, by output key."""
    attrition_cfg = profile.use_cases.get("attrition", {})
    features = attrition_cfg.get("features", scores.ATTRITION_FEATURES)
    weights = attrition_cfg.get("weights", scores.ATTRITION_WEIGHTS if "features" not in attrition_cfg else [1.0] * len(features))
    attrition = scores.attrition_risk(source, profile.binding("attrition"), features, weights)
    demand = trends.demand_forecast(
        source, profile.binding("workforce_demand"), profile.param("workforce_demand", "growth_factor", 1.01)
    )
    flight = scores.flight_risk(source, profile.binding("flight_risk"))
    mobility = scores.internal_mobility(source, profile.binding("internal_mobility"))
    dei = trends.diversity_forecast(source, profile.binding("dei_forecast"), profile.param("dei_forecast", "improvement_rate", 0.01))
    comp = compensation.compensation_anomaly(
        source,
        profile.binding("comp_anomaly"),
        profile.param("comp_anomaly", "medium_threshold", 1.5),
        profile.param("comp_anomaly", "high_threshold", 2.5),
    )
    health_binding = profile.binding("workforce_health_score")
    health_weights = profile.param("workforce_health_score", "weights", health.HEALTH_WEIGHTS)
    same_binding = all(
        profile.binding(case).mapping == health_binding.mapping
        for case in ("attrition", "workforce_demand", "flight_risk", "internal_mobility", "dei_forecast", "comp_anomaly")
    )
    if same_binding:
        # One pass over the source instead of re-reading it through the six results.
        workforce_health = health.workforce_health_from_snapshot(
            source,
            health_binding,
            health_weights,
            profile.param("workforce_demand", "growth_factor", 1.01),
            profile.param("dei_forecast", "improvement_rate", 0.01),
            features,
            weights,
        )
    else:
        workforce_health = health.workforce_health(
            attrition_df=attrition,
            demand_df=demand,
            flight_df=flight,
            mobility_df=mobility,
            dei_df=dei,
            comp_df=comp,
            base_df=source,
            binding=health_binding,
            weights=health_weights,
        )
    return {
        "attrition_table": attrition,
        "demand_forecast_table": demand,
        "flight_risk_table": flight,
        "internal_mobility_table": mobility,
        "dei_forecast_table": dei,
        "comp_anomaly_table": comp,
        "workforce_health_table": workforce_health,
    }


def _check_targets(spark: SparkSession, profile: Profile) -> None:
    for key in OUTPUT_KEYS:
        parts = str(profile.outputs[key]).replace("`", "").split(".")
        if len(parts) > 1 and not spark.catalog.databaseExists(".".join(parts[:-1])):
            raise ValueError(f"output {key}: database {'.'.join(parts[:-1])!r} does not exist")
        if profile.write_mode in ("error", "errorifexists") and spark.catalog.tableExists(str(profile.outputs[key])):
            raise ValueError(f"output {key}: table {profile.outputs[key]!r} exists and the write mode is {profile.write_mode}")
    log = profile.run_log
    if log.enabled:
        parts = log.table.replace("`", "").split(".")
        if len(parts) > 1 and not spark.catalog.databaseExists(".".join(parts[:-1])):
            raise ValueError(f"run log: database {'.'.join(parts[:-1])!r} does not exist")


def next_run_number(spark: SparkSession, profile: Profile) -> int:
    """1 after the last run that all seven tables hold; every run writes at least one row to each of them, or to none."""
    last = []
    for key in OUTPUT_KEYS:
        target = str(profile.outputs[key])
        held = spark.table(target).agg(F.max(RUN_NUMBER)).first()[0] if spark.catalog.tableExists(target) else None
        last.append(held or 0)
    if max(last) > min(last) + 1:
        raise ValueError(f"the output tables end with different runs, {min(last)} to {max(last)}; write them anew in overwrite mode")
    return min(last) + 1


def _write_counted(df: DataFrame, target: str, mode: str, fmt: str, run_number: int) -> float:
    """Write a run's rows and return their number, observed during the write."""
    spark = df.sparkSession
    numbered = df.withColumn(RUN_NUMBER, F.lit(run_number))
    if mode == "ignore":
        # The write may be skipped, in which case no metric would ever arrive.
        write_table(numbered, target, mode, fmt, [RUN_NUMBER])
        return float(df.count())
    observation = Observation()
    count = F.count(F.lit(1)).alias("rows")
    if mode == "append" and spark.catalog.tableExists(target):
        overwrite_partition(df.observe(observation, count), target, RUN_NUMBER, run_number)
    else:
        write_table(numbered.observe(observation, count), target, mode, fmt, [RUN_NUMBER])
    return float(observation.get["rows"])


def _in_parallel(task, keys, workers: int) -> list:
    """Run ``task`` for each key, as concurrent Spark jobs when ``workers`` > 1; results in key order."""
    if workers <= 1:
        return [task(key) for key in keys]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(task, keys))


def run_scoring(
    spark: SparkSession,
    profile: Profile | Mapping[str, Any],
    parallel_writes: int = 4,
    on_written: Callable[[str], None] | None = None,
) -> dict[str, float]:
    """Run a profile end to end and return the eight row counts (as floats).

    The seven results are independent jobs; up to ``parallel_writes`` of them run at once from
    driver threads, so small results (forecasts, unit scores) do not leave the cluster idle
    while they finish.  With 1 they run one after another.  ``on_written`` is called with the output key
    of each table once it is written; an exception from it ends the run.
    """
    if not isinstance(profile, Profile):
        profile = Profile.from_mapping(profile)
    _check_targets(spark, profile)
    source = load_source(spark, profile.source)
    if profile.validate_input:
        binding = profile.binding()
        validate_input(source, list(dict.fromkeys(binding.names(LOGICAL_COLUMNS))), binding)
    if str(profile.source.get("sql_query") or "").strip():
        source = stage(source, "source")
    results = compute_results(source, profile)
    run_number = 1
    if profile.write_mode == "append":
        _check_schemas(spark, profile, results)
        run_number = next_run_number(spark, profile)
    run_id = str(uuid.uuid4())
    attempts.record(spark, profile, run_id, attempts.STARTED)

    def write(key: str) -> float:
        rows = _write_counted(results[key], str(profile.outputs[key]), profile.write_mode, profile.output_format, run_number)
        if on_written:
            on_written(key)
        return rows

    try:
        counts = dict(zip(OUTPUT_KEYS, _in_parallel(write, OUTPUT_KEYS, parallel_writes), strict=True))
    except Exception:
        attempts.record(spark, profile, run_id, attempts.FAILED)
        log_run(spark, profile, {}, run_id)  # a record without counts marks a run that broke off
        raise
    metrics = {"source_row_count": counts["attrition_table"]}
    metrics.update({f"{METRIC_NAMES[key]}_row_count": counts[key] for key in OUTPUT_KEYS})
    attempts.record(spark, profile, run_id, attempts.FINISHED, metrics)
    log_run(spark, profile, metrics, run_id)
    return metrics


def _check_schemas(spark: SparkSession, profile: Profile, results: Mapping[str, DataFrame]) -> None:
    """Appending to a table with other columns would fail after other tables had grown; refuse it first."""
    for key in OUTPUT_KEYS:
        target = str(profile.outputs[key])
        columns = sorted([*results[key].dtypes, (RUN_NUMBER, "int")])
        if spark.catalog.tableExists(target) and sorted(spark.table(target).dtypes) != columns:
            raise ValueError(f"output {key}: table {target!r} has other columns than the result")


def metrics_frame(spark: SparkSession, metrics: Mapping[str, float]) -> DataFrame:
    """The run's counts as rows of (metric, row_count)."""
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("row_count", T.DoubleType())])
    return spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], schema)


def log_run(spark: SparkSession, profile: Profile, metrics: Mapping[str, float], run_id: str) -> None:
    """Append one record of this run to the run-log table; nothing when logging is switched off."""
    log = profile.run_log
    if not log.enabled:
        return
    row = (
        run_id,
        None,
        log.run_name,
        log.experiment,
        profile.source_table,
        profile.write_mode,
        dict(log.tags),
        {k: float(v) for k, v in metrics.items()},
    )
    record = spark.createDataFrame([row], RUN_LOG_SCHEMA).withColumn("logged_at", F.current_timestamp())
    write_table(record.select(*RUN_LOG_SCHEMA.fieldNames()), log.table, "append", profile.output_format)


def output_row_counts(spark: SparkSession, profile: Profile) -> DataFrame:
    """Rows in each of the seven written result tables."""
    frames = [
        spark.table(profile.outputs[key]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(METRIC_NAMES[key]).alias("model"), "rows"
        )
        for key in OUTPUT_KEYS
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULL first and NaN after numbers.

    Spark plans this as a per-partition top-n merged on one task, so only ``n`` rows per task move.
    """
    return df.orderBy(*[F.col("`" + c.replace("`", "``") + "`").asc_nulls_first() for c in df.columns]).limit(n)
