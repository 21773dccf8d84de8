"""Row-level workforce scores: attrition risk, flight risk and internal mobility.

Each operator is a single projection over the snapshot: one output row per input row, no
shuffle, and every expression a built-in Spark function inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, passthrough, quoted
from workforce_analytics.functions.expressions import band, clamp

# Attrition features (logical names) and their weights, in the order they are summed.
ATTRITION_FEATURES = (
    "tenure_months",
    "salary_change_pct",
    "promotion_count_12m",
    "performance_rating",
    "manager_changes_12m",
    "internal_moves_12m",
    "absence_days_90d",
    "engagement_score",
)
ATTRITION_WEIGHTS = (0.6, 0.5, -0.7, -0.4, 0.7, -0.5, 0.6, -0.6)

# Output column and multiplier of the raw attrition score for each horizon.
ATTRITION_HORIZONS = (("risk_30_days", 0.90), ("risk_60_days", 1.00), ("risk_90_days", 1.10))

RISK_COLUMNS = tuple(name for name, _ in ATTRITION_HORIZONS)


def check_features(features: Sequence[str], weights: Sequence[float]) -> None:
    """Reject feature and weight lists that cannot be paired one to one."""
    if len(features) == 0:
        raise ValueError("attrition needs at least one feature")
    if len(features) != len(weights):
        raise ValueError(
            f"attrition has {len(features)} features but {len(weights)} weights; they must pair one to one"
        )


def weighted_contributions(
    df: DataFrame, binding: ColumnBinding, features: Sequence[str], weights: Sequence[float]
) -> list[tuple[str, Column]]:
    """(physical name, value as double with NULL as 0, times its weight) for each feature."""
    check_features(features, weights)
    out = []
    for logical, weight in zip(features, weights):
        name = binding(logical)
        out.append((name, F.coalesce(numeric(df, name), F.lit(0.0)) * F.lit(float(weight))))
    return out


def raw_attrition_score(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    features: Sequence[str] = ATTRITION_FEATURES,
    weights: Sequence[float] = ATTRITION_WEIGHTS,
) -> Column:
    """Weighted sum of the features, added left to right; no intercept and no scaling."""
    terms = [term for _, term in weighted_contributions(df, binding, features, weights)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def attrition_columns(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    features: Sequence[str] = ATTRITION_FEATURES,
    weights: Sequence[float] = ATTRITION_WEIGHTS,
    high: float = 75.0,
    medium: float = 40.0,
) -> dict[str, Column]:
    """Risk at each horizon (clamped to 0..100, rounded half-up to 2 places) and the bucket.

    The bucket is taken from the rounded 60-day risk.  A NaN feature yields 100 at every horizon.
    """
    raw = raw_attrition_score(df, binding, features, weights)
    cols = {name: F.round(clamp(raw * F.lit(k), 0.0, 100.0), 2) for name, k in ATTRITION_HORIZONS}
    cols["attrition_risk_bucket"] = band(cols["risk_60_days"], high, medium)
    return cols


def attrition_risk(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    features: Sequence[str] = ATTRITION_FEATURES,
    weights: Sequence[float] = ATTRITION_WEIGHTS,
    high: float = 75.0,
    medium: float = 40.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Attrition risk at 30, 60 and 90 days with a High/Medium/Low bucket, one row per input row.

    Output: the employee id, each feature as a double (NULL kept, absent features as 0.0),
    the three risks, the bucket, then any ``carry`` columns unchanged.
    """
    names = binding.names(features)
    scored = attrition_columns(df, binding, features, weights, high, medium)
    seen: list[str] = []
    feature_cols = []
    for name in names:
        if name not in seen:
            seen.append(name)
            feature_cols.append(numeric(df, name).alias(name))
    return df.select(
        passthrough(df, binding("employee_id")).alias(binding("employee_id")),
        *feature_cols,
        *[col.alias(name) for name, col in scored.items()],
        *[quoted(c) for c in carry],
    )


def attrition_drivers(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    features: Sequence[str] = ATTRITION_FEATURES,
    weights: Sequence[float] = ATTRITION_WEIGHTS,
) -> DataFrame:
    """Explain each row's raw attrition score by its largest positive feature contribution.

    ``top_driver`` is the feature whose weighted value is greatest and above 0, the earliest
    feature winning ties; NULL (with a NULL ``top_contribution``) when none is positive.
    """
    terms = weighted_contributions(df, binding, features, weights)
    candidates = [
        F.when(term > 0, F.struct(term.alias("c"), F.lit(-i).alias("order"), F.lit(name).alias("name")))
        for i, (name, term) in enumerate(terms)
    ]
    top = F.greatest(*candidates) if len(candidates) > 1 else candidates[0]
    return df.select(
        quoted(binding("record_id")),
        quoted(binding("employee_id")),
        raw_attrition_score(df, binding, features, weights).alias("raw_score"),
        top["name"].alias("top_driver"),
        top["c"].alias("top_contribution"),
    )


def flight_risk_columns(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    high: float = 70.0,
    medium: float = 40.0,
) -> dict[str, Column]:
    """Flight-risk score (not clamped) and band.

    Flags are read as numbers (NULL or non-numeric text counts 0); NULL engagement counts 50.
    """
    top = F.coalesce(numeric(df, binding("top_performer_flag")), F.lit(0.0))
    critical = F.coalesce(numeric(df, binding("critical_role_flag")), F.lit(0.0))
    leadership = F.coalesce(numeric(df, binding("leadership_pipeline_flag")), F.lit(0.0))
    engagement = F.coalesce(numeric(df, binding("engagement_score")), F.lit(50.0))
    score = F.round(
        top * F.lit(25.0) + critical * F.lit(25.0) + leadership * F.lit(20.0) + (F.lit(100.0) - engagement) * F.lit(0.3),
        2,
    )
    return {"flight_risk_score": score, "flight_risk_band": band(score, high, medium)}


def key_talent(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> Column:
    """True for top performers and holders of critical roles (flag read as a number equal to 1)."""
    top = F.coalesce(numeric(df, binding("top_performer_flag")), F.lit(0.0))
    critical = F.coalesce(numeric(df, binding("critical_role_flag")), F.lit(0.0))
    return (top == 1.0) | (critical == 1.0)


def flight_risk(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    high: float = 70.0,
    medium: float = 40.0,
) -> DataFrame:
    """Flight-risk score and band for every row; the four inputs pass through in their own types."""
    inputs = binding.names(
        ["top_performer_flag", "critical_role_flag", "leadership_pipeline_flag", "engagement_score"]
    )
    scored = flight_risk_columns(df, binding, high, medium)
    return df.select(
        passthrough(df, binding("employee_id")).alias(binding("employee_id")),
        *[passthrough(df, name).alias(name) for name in inputs],
        *[col.alias(name) for name, col in scored.items()],
    )


def mobility_columns(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> dict[str, Column]:
    """Recommended next role and confidence.

    First rule that holds: performance >= 4.5 and tenure >= 2 adds " - Senior"; performance
    >= 3.5 and tenure >= 1 adds " - Lead"; otherwise the current role.  Tenure is compared as
    given (months).  Confidence is ``round(least(1, perf/5*0.7 + tenure/10*0.3), 3)``; because
    ``least`` skips NULL, a NULL input gives a confidence of 1.0.
    """
    role = passthrough(df, binding("current_role")).cast("string")
    tenure = numeric(df, binding("tenure_months"))
    performance = numeric(df, binding("performance_rating"))
    recommended = (
        F.when((performance >= 4.5) & (tenure >= 2), F.concat(role, F.lit(" - Senior")))
        .when((performance >= 3.5) & (tenure >= 1), F.concat(role, F.lit(" - Lead")))
        .otherwise(role)
    )
    confidence = F.round(
        F.least(F.lit(1.0), (performance / F.lit(5.0)) * F.lit(0.7) + (tenure / F.lit(10.0)) * F.lit(0.3)), 3
    )
    return {"recommended_role": recommended, "mobility_confidence": confidence}


def internal_mobility(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Next-role recommendation for every row, with role, tenure and performance passed through."""
    role, tenure, performance = binding.names(["current_role", "tenure_months", "performance_rating"])
    scored = mobility_columns(df, binding)
    return df.select(
        passthrough(df, binding("employee_id")).alias(binding("employee_id")),
        passthrough(df, role).alias(role),
        numeric(df, tenure).alias(tenure),
        numeric(df, performance).alias(performance),
        *[col.alias(name) for name, col in scored.items()],
    )
