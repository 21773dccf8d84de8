"""Record of every attempt at a scoring run, from before its first write.

The attempts table lies beside the run log.  Every change of an attempt's state appends a row; its latest
row holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.plans.profile import Profile
from workforce_analytics.sources.sinks import write_table

STARTED, FAILED, FINISHED = "started", "failed", "finished"

ATTEMPT_SCHEMA = (
    "run_id STRING, at TIMESTAMP, status STRING, run_name STRING, experiment STRING, source_table STRING, write_mode STRING, "
    "tags MAP<STRING, STRING>, metrics MAP<STRING, DOUBLE>"
)


def attempts_table(profile: Profile) -> str:
    name = profile.run_log.table
    return f"{name[:-1]}_attempts`" if name.endswith("`") else f"{name}_attempts"


def record(spark: SparkSession, profile: Profile, run_id: str, status: str, metrics: Mapping[str, float] | None = None) -> None:
    """Note an attempt's new state; nothing when logging is switched off."""
    log = profile.run_log
    if not log.enabled:
        return
    row = (
        run_id, dt.datetime.now(dt.timezone.utc), status, log.run_name, log.experiment, profile.source_table, profile.write_mode,
        dict(log.tags), dict(metrics or {}),
    )
    write_table(spark.createDataFrame([row], ATTEMPT_SCHEMA), attempts_table(profile), "append", profile.output_format)


def attempts(spark: SparkSession, profile: Profile) -> DataFrame:
    """One row per attempt: its latest state and when it started."""
    rows = spark.table(attempts_table(profile))
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in ("run_id", "at")]), "at").alias("latest")
    return rows.groupBy("run_id").agg(F.min("at").alias("started_at"), latest).select("run_id", "started_at", "latest.*")
