"""Run profiles: where the snapshot comes from, where results go, and the model parameters.

A profile is a plain mapping (for example parsed from YAML by the caller) with the sections
``source``, ``outputs``, ``column_mappings``, ``use_cases``, ``write_mode`` and ``run_log``.
:meth:`Profile.from_mapping` checks it completely before anything is read or written.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from workforce_analytics.functions.columns import ColumnBinding
from workforce_analytics.operators.health import HEALTH_WEIGHTS
from workforce_analytics.operators.scores import ATTRITION_FEATURES, ATTRITION_WEIGHTS, check_features
from workforce_analytics.sources.sinks import check_write_mode

# Output keys of the seven results, in write order.
OUTPUT_KEYS = (
    "attrition_table",
    "demand_forecast_table",
    "flight_risk_table",
    "internal_mobility_table",
    "dei_forecast_table",
    "comp_anomaly_table",
    "workforce_health_table",
)

# For each use case, which profile key names the column that fills which logical role.
ROLE_KEYS = {
    "workforce_demand": {"date_col": "event_date", "headcount_col": "headcount"},
    "flight_risk": {
        "top_performer_col": "top_performer_flag",
        "critical_role_col": "critical_role_flag",
        "leadership_pipeline_col": "leadership_pipeline_flag",
        "engagement_col": "engagement_score",
    },
    "internal_mobility": {
        "current_role_col": "current_role",
        "tenure_col": "tenure_months",
        "performance_col": "performance_rating",
    },
    "dei_forecast": {"date_col": "event_date", "diversity_ratio_col": "diversity_ratio"},
    "comp_anomaly": {"compensation_col": "compensation_amount", "pay_band_col": "pay_band"},
    "workforce_health_score": {
        "business_unit_col": "business_unit",
        "absenteeism_col": "absence_days_90d",
        "engagement_col": "engagement_score",
        "hiring_velocity_col": "hiring_velocity_score",
    },
}

DEFAULT_RUN_NAME = "workforce-scoring"
DEFAULT_RUN_LOG_TABLE = "workforce_run_log"

_IDENTIFIER = re.compile(r"^(`[^`]+`|[A-Za-z_][A-Za-z0-9_]*)(\.(`[^`]+`|[A-Za-z_][A-Za-z0-9_]*)){0,2}$")


@dataclass(frozen=True)
class RunLogSettings:
    enabled: bool = True
    table: str = DEFAULT_RUN_LOG_TABLE
    run_name: str = DEFAULT_RUN_NAME
    experiment: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Profile:
    source: Mapping[str, Any]
    outputs: Mapping[str, str]
    write_mode: str = "overwrite"
    output_format: str = "parquet"
    column_mappings: Mapping[str, str] = field(default_factory=dict)
    use_cases: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    run_log: RunLogSettings = field(default_factory=RunLogSettings)
    validate_input: bool = False

    @classmethod
    def from_mapping(cls, raw: Mapping[str, Any]) -> Profile:
        if not isinstance(raw, Mapping) or "source" not in raw or "outputs" not in raw:
            raise ValueError("a profile must include 'source' and 'outputs' sections")
        source = dict(raw["source"] or {})
        if not (str(source.get("sql_query") or "").strip() or source.get("gold_hr_table")):
            raise ValueError("source needs a non-empty sql_query or a gold_hr_table")
        outputs = dict(raw["outputs"] or {})
        missing = [k for k in OUTPUT_KEYS if not outputs.get(k)]
        if missing:
            raise ValueError(f"outputs lack {', '.join(missing)}")
        for key in OUTPUT_KEYS:
            if not _IDENTIFIER.match(str(outputs[key])):
                raise ValueError(f"output {key} = {outputs[key]!r} is not a table name")
        targets = [str(outputs[k]).lower() for k in OUTPUT_KEYS]
        if len(set(targets)) != len(targets):
            raise ValueError("the seven output tables must be distinct")
        source_table = str(source.get("gold_hr_table") or "").lower()
        if source_table and source_table in targets:
            raise ValueError(f"output table {source.get('gold_hr_table')!r} is also the source table")
        write_mode = str(raw.get("write_mode", "overwrite"))
        check_write_mode(write_mode)
        use_cases = {k: dict(v or {}) for k, v in dict(raw.get("use_cases") or {}).items()}
        attrition = use_cases.get("attrition", {})
        features = attrition.get("features", ATTRITION_FEATURES)
        weights = attrition.get("weights", ATTRITION_WEIGHTS if "features" not in attrition else [1.0] * len(features))
        check_features(features, weights)
        health_weights = use_cases.get("workforce_health_score", {}).get("weights", HEALTH_WEIGHTS)
        absent = [k for k in HEALTH_WEIGHTS if k not in health_weights]
        if absent:
            raise ValueError(f"health weights lack {', '.join(absent)}")
        log_raw = dict(raw.get("run_log") or raw.get("mlflow") or {})
        run_log = RunLogSettings(
            enabled=bool(log_raw.get("enabled", True)),
            table=str(log_raw.get("table", DEFAULT_RUN_LOG_TABLE)),
            run_name=str(log_raw.get("run_name") or DEFAULT_RUN_NAME),
            experiment=log_raw.get("experiment") or None,
            tags={str(k): str(v) for k, v in dict(log_raw.get("tags") or {}).items()},
        )
        return cls(
            source=source,
            outputs=outputs,
            write_mode=write_mode,
            output_format=str(raw.get("output_format", "parquet")),
            column_mappings=dict(raw.get("column_mappings") or {}),
            use_cases=use_cases,
            run_log=run_log,
            validate_input=bool(raw.get("validate_input", False)),
        )

    @property
    def source_table(self) -> str:
        """The source table for the run log; ``unknown`` when the source is a SQL query."""
        if str(self.source.get("sql_query") or "").strip():
            return "unknown"
        return str(self.source.get("gold_hr_table") or "unknown")

    def binding(self, use_case: str | None = None) -> ColumnBinding:
        """Logical roles resolved through ``column_mappings``, with the use case's ``*_col`` keys applied."""
        mapping = dict(self.column_mappings)
        if use_case is not None:
            params = self.use_cases.get(use_case, {})
            for key, role in ROLE_KEYS.get(use_case, {}).items():
                if key in params:
                    logical = str(params[key])
                    mapping[role] = self.column_mappings.get(logical, logical)
        return ColumnBinding(mapping)

    def param(self, use_case: str, key: str, default: Any) -> Any:
        return self.use_cases.get(use_case, {}).get(key, default)
