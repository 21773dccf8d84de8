"""Workforce analytics on Spark: scores, forecasts, anomalies and health per business unit.

The main operators are re-exported here; every one takes and returns a ``DataFrame``.
"""

from workforce_analytics.functions.columns import GOLD_BINDING, SNAPSHOT_BINDING, ColumnBinding
from workforce_analytics.operators.health import workforce_health, workforce_health_from_snapshot
from workforce_analytics.operators.scores import attrition_risk, flight_risk, internal_mobility
from workforce_analytics.operators.trends import demand_forecast, diversity_forecast

__all__ = [
    "GOLD_BINDING",
    "SNAPSHOT_BINDING",
    "ColumnBinding",
    "attrition_risk",
    "demand_forecast",
    "diversity_forecast",
    "flight_risk",
    "internal_mobility",
    "workforce_health",
    "workforce_health_from_snapshot",
]
