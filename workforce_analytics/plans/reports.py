"""Ready-to-run workforce reports over the HR gold tables stored as Parquet under a folder.

Each function takes a ``SparkSession`` and the folder holding ``<table>.parquet`` files and
returns a lazy ``DataFrame``; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce_analytics.functions import columns as cols
from workforce_analytics.operators import (
    compensation,
    current,
    disclosure,
    drift,
    hazard,
    headcount,
    health,
    history,
    latest,
    model,
    movements,
    pay_gap,
    quality,
    retention,
    scores,
    trends,
)
from workforce_analytics.sources import curate, star, tables

# Columns that must be present before scoring, and that a missing-column check reports.
DEFAULT_REQUIRED = ("tenure_months", "engagement_score", "Attr_tenure", "Attr_OV_Engagement")

# Measure and flag columns that hold numbers, possibly as integers, decimals or text.
NUMERIC_INPUTS = (
    "Attr_prmtn",
    "Attr_mgr_change",
    "Attr_ltral",
    "Potential",
    "Eligibility_for_Scorecard_Flag",
    "Attr_OV_Talent_Development",
    "Wage",
)


def workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workforce snapshot fact."""
    return tables.read_parquet_table(spark, data_dir, tables.WORKFORCE_TABLE)


def attrition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition risk at 30, 60 and 90 days with a bucket, for every snapshot row."""
    return scores.attrition_risk(workforce(spark, data_dir))


def flight_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight-risk score and band for every snapshot row."""
    return scores.flight_risk(workforce(spark, data_dir))


def internal_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-role recommendation and confidence for every snapshot row."""
    return scores.internal_mobility(workforce(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount with a three-month moving-average forecast."""
    return trends.demand_forecast(workforce(spark, data_dir))


def diversity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean diversity ratio with a three-month moving-average forecast."""
    return trends.diversity_forecast(workforce(spark, data_dir))


def demand_forecast_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly headcount forecast within each business unit."""
    return trends.demand_forecast(workforce(spark, data_dir), by=["HR_Sector"])


def diversity_forecast_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly diversity-ratio forecast within each business unit."""
    return trends.diversity_forecast(workforce(spark, data_dir), by=["HR_Sector"])


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's headcount forecast against the next month's actual."""
    return trends.forecast_backtest(demand_forecast(spark, data_dir))


def compensation_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay z-score within pay band and an outlier flag, for every snapshot row."""
    return compensation.compensation_anomaly(workforce(spark, data_dir))


def comp_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay statistics per pay band over all snapshot rows."""
    return compensation.comp_band_stats(workforce(spark, data_dir))


def pay_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th pay percentiles per pay band."""
    return compensation.pay_quantiles_by_band(workforce(spark, data_dir))


def workforce_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-part health score per business unit."""
    return health.workforce_health_from_snapshot(workforce(spark, data_dir))


def health_score_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health score per business unit within each snapshot month."""
    return health.health_score_by_month(workforce(spark, data_dir))


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot under the 22 logical column names."""
    return cols.bind_columns(workforce(spark, data_dir), cols.GOLD_BINDING)


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with absent required columns added as 0.0."""
    return cols.ensure_columns(workforce(spark, data_dir), DEFAULT_REQUIRED)


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with measure and flag columns as doubles (non-numbers as NULL)."""
    return cols.coerce_to_double(workforce(spark, data_dir), NUMERIC_INPUTS)


def star_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema flattened into the 22-column snapshot."""
    def read(name: str) -> DataFrame:
        return tables.read_parquet_table(spark, data_dir, name)

    return star.star_snapshot(
        read(tables.WORKFORCE_TABLE), read(tables.COMPENSATION_TABLE), read(tables.EMPLOYEE_TABLE), read(tables.JOB_TABLE)
    )


def history_filter(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Snapshot rows of the 360 days before ``as_of``, by default the current date."""
    return curate.history_filter(workforce(spark, data_dir), as_of)


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot without records delivered more than once."""
    return curate.snapshot_dedup(workforce(spark, data_dir))


def latest_snapshot_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee id's most recent snapshot row."""
    return latest.latest_snapshot_per_employee(workforce(spark, data_dir))


def attrition_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's largest positive contribution to its attrition score."""
    return scores.attrition_drivers(workforce(spark, data_dir))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_parquet_table(spark, data_dir, name)


def separations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separations log."""
    return _table(spark, data_dir, tables.SEPARATIONS_TABLE)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee dimension."""
    return _table(spark, data_dir, tables.EMPLOYEE_TABLE)


def compensation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compensation fact."""
    return _table(spark, data_dir, tables.COMPENSATION_TABLE)


def input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required columns, NULL employee ids and repeated employee-date keys."""
    return quality.input_quality(workforce(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of every snapshot column."""
    return quality.null_profile(workforce(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows outside the documented measure ranges, per rule."""
    return quality.range_violations(workforce(spark, data_dir))


def duplicate_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-date keys held by several snapshot rows."""
    return quality.duplicate_snapshot_keys(workforce(spark, data_dir))


def orphan_job_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job codes the job dimension does not know."""
    return quality.orphan_job_codes(workforce(spark, data_dir), _table(spark, data_dir, tables.JOB_TABLE))


def orphan_compensation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compensation rows without a snapshot row of the same employee and date."""
    return quality.orphan_compensation_rows(workforce(spark, data_dir), compensation_facts(spark, data_dir))


def dim_employee_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a join on employee alone adds for employees with several versions."""
    return quality.dim_employee_fanout(workforce(spark, data_dir), employees(spark, data_dir))


def snapshot_after_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows dated after the employee's termination."""
    return quality.snapshot_after_termination(workforce(spark, data_dir), separations(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-loaded rows and the worst delay per snapshot month."""
    return quality.late_arrival_report(workforce(spark, data_dir))


def attrition_risk_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition risk of every employee on their current snapshot."""
    return current.attrition_risk_latest(workforce(spark, data_dir))


def key_talent_flight_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight risk of current top performers and critical-role holders."""
    return current.key_talent_flight_risk(workforce(spark, data_dir))


def top_flight_risk_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten current employees most at risk of leaving in each unit."""
    return current.top_flight_risk_per_unit(workforce(spark, data_dir))


def mobility_candidates_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest step-up candidates per current role."""
    return current.mobility_candidates_top_k(workforce(spark, data_dir))


def comp_anomaly_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay outliers among current employees, statistics over current rows."""
    return current.comp_anomaly_latest(workforce(spark, data_dir))


def diversity_mix_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and ethnicity composition of each unit on current snapshots."""
    return current.diversity_mix_by_unit(workforce(spark, data_dir), employees(spark, data_dir))


def gender_pay_gap_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay of women and men per grade and the relative gap."""
    return current.gender_pay_gap_by_grade(workforce(spark, data_dir), employees(spark, data_dir))


def employee_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of the employee dimension."""
    return history.employee_scd2_history(employees(spark, data_dir))


def point_in_time_employee_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot row with the employee version in effect on its date."""
    return history.point_in_time_employee_join(workforce(spark, data_dir), employees(spark, data_dir))


def compensation_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot row with the latest compensation record on or before its date."""
    return history.compensation_as_of_join(workforce(spark, data_dir), compensation_facts(spark, data_dir))


def pay_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base pay per compensation date with its change from the previous date."""
    return history.pay_change_history(compensation_facts(spark, data_dir))


def comp_grade_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-dates whose workforce and compensation pay grades differ."""
    return history.comp_grade_mismatch(workforce(spark, data_dir), compensation_facts(spark, data_dir))


def unit_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between business units from consecutive snapshots."""
    return history.unit_transfer_flows(workforce(spark, data_dir))


def risk_bucket_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose attrition bucket rose since the previous snapshot."""
    return history.risk_bucket_escalations(workforce(spark, data_dir))


def attrition_backtest(spark: SparkSession, data_dir: str, until: dt.date | str | None = None) -> DataFrame:
    """Observed 60-day leave rate per attrition bucket, over snapshots up to ``until``."""
    return retention.attrition_backtest(workforce(spark, data_dir), separations(spark, data_dir), until=until)


def risk_calibration_bins(spark: SparkSession, data_dir: str, until: dt.date | str | None = None) -> DataFrame:
    """Observed 60-day leave rate per ten-point risk band, over snapshots up to ``until``."""
    return retention.risk_calibration_bins(workforce(spark, data_dir), separations(spark, data_dir), until=until)


def separations_by_reason_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separations per month and reason, double entries counted once."""
    return retention.separations_by_reason_month(separations(spark, data_dir))


def attrition_rate_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised monthly attrition from separations and snapshots."""
    return retention.attrition_rate_actual(workforce(spark, data_dir), separations(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly entry cohort present one to twelve months later."""
    return retention.cohort_retention(workforce(spark, data_dir))


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier retention curve per business unit."""
    return retention.tenure_survival_curve(workforce(spark, data_dir), separations(spark, data_dir))


def distinct_headcount_by_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees, open positions and FTE per unit and month."""
    return headcount.distinct_headcount_by_unit_month(workforce(spark, data_dir))


def approx_distinct_employees_by_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct employees per unit and month."""
    return headcount.approx_distinct_employees_by_unit_month(workforce(spark, data_dir))


def attrition_bucket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows and mean risk per month and attrition bucket."""
    return headcount.attrition_bucket_trend(workforce(spark, data_dir))


def engagement_trend_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean engagement per unit with a trailing three-month mean."""
    return headcount.engagement_trend_by_unit(workforce(spark, data_dir))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly population stability index of each attrition feature."""
    return drift.feature_drift_psi(workforce(spark, data_dir))


def attrition_model_train(spark: SparkSession, data_dir: str, **windows: dt.date | str) -> DataFrame:
    """Leave classifier trained on past snapshots, scoring a later test period; ``windows`` are the dates
    ``train_until``, ``test_from`` and ``test_until``."""
    return model.train_and_test(workforce(spark, data_dir), separations(spark, data_dir), **windows)


def attrition_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave probability of every current employee from the trained classifier."""
    return model.score_current(workforce(spark, data_dir), separations(spark, data_dir))


def attrition_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier settings compared by time-ordered validation over months."""
    return model.time_ordered_tuning(workforce(spark, data_dir), separations(spark, data_dir))


def headcount_by_job_family_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees, open positions and FTE per job family and month."""
    return headcount.headcount_by_job_family_month(workforce(spark, data_dir), _table(spark, data_dir, tables.JOB_TABLE))


def attrition_rate_by_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised monthly attrition per business unit."""
    return retention.attrition_rate_by_unit_month(workforce(spark, data_dir), separations(spark, data_dir))


def mobility_recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often mobility recommendations were followed by a role change."""
    return history.mobility_recommendation_outcomes(workforce(spark, data_dir))


def headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount change per unit by joiners, transfers and leavers."""
    return movements.headcount_bridge(workforce(spark, data_dir), separations(spark, data_dir))


def headcount_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per unit in the twelve months after the data."""
    return movements.headcount_projection(workforce(spark, data_dir))


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender pay gap of current employees at equal grade, function and tenure."""
    return pay_gap.adjusted_pay_gap(workforce(spark, data_dir), employees(spark, data_dir))


def publishable_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current headcount per unit and ethnicity with totals, small groups protected."""
    return disclosure.publishable_headcount(workforce(spark, data_dir), employees(spark, data_dir))


def leaving_hazard_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each attrition feature on the risk of leaving, estimated from actual leavers."""
    return hazard.leaving_hazard_factors(workforce(spark, data_dir), separations(spark, data_dir))
