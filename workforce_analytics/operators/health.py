"""Eight-part workforce health score per business unit.

A unit's score means are taken over every pair of a score row and a snapshot row of that unit
with the same employee id.  An employee with ``n`` rows would give ``n**2`` pairs, and the
open-position id alone would give a quadratic blow-up, so the means are computed in linear
work instead: with ``S(e)``/``C(e)`` the sum and non-NULL count of a score for employee ``e``
and ``m(e, u)`` the employee's row count in unit ``u``,

    mean(u) = sum_e m(e, u) * S(e) / sum_e m(e, u) * C(e)

Both sides are partial/final hash aggregates, so the join sees one row per employee (and unit)
whatever the skew of the raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, passthrough, quoted
from workforce_analytics.functions.expressions import month_start, safe_ratio
from workforce_analytics.operators.compensation import compensation_anomaly
from workforce_analytics.operators.scores import (
    ATTRITION_FEATURES,
    ATTRITION_WEIGHTS,
    attrition_columns,
    flight_risk_columns,
    mobility_columns,
)
from workforce_analytics.operators.trends import demand_forecast, diversity_forecast

# Weight of each part of the health score; they are not normalised.
HEALTH_WEIGHTS = {
    "attrition": 0.25,
    "hiring_velocity": 0.15,
    "engagement": 0.15,
    "diversity": 0.15,
    "absenteeism": 0.10,
    "mobility": 0.10,
    "flight_risk": 0.05,
    "comp_anomaly": 0.05,
}

# Score column of each result whose unit mean enters the health score.
SCORE_PARTS = (
    ("avg_attrition_risk", "risk_60_days"),
    ("avg_flight_risk", "flight_risk_score"),
    ("avg_mobility_conf", "mobility_confidence"),
    ("avg_comp_anomaly", "anomaly_score"),
)

HEALTH_COLUMNS = (
    "workforce_health_score",
    "avg_attrition_risk",
    "avg_engagement",
    "avg_absenteeism",
    "dei_ratio",
    "forecast_hc",
)


def check_weights(weights: Mapping[str, float]) -> None:
    missing = [k for k in HEALTH_WEIGHTS if k not in weights]
    if missing:
        raise ValueError(f"health weights lack {', '.join(missing)}")


def health_score(weights: Mapping[str, float] = HEALTH_WEIGHTS) -> Column:
    """The rounded weighted sum of the eight parts, each defaulted when its input is NULL."""
    check_weights(weights)
    hundred = F.lit(100.0)

    def part(name: str, default: float) -> Column:
        return F.coalesce(F.col(name), F.lit(default))

    total = (
        (hundred - part("avg_attrition_risk", 50.0)) * F.lit(float(weights["attrition"]))
        + F.least(hundred, part("avg_hiring_velocity", 50.0)) * F.lit(float(weights["hiring_velocity"]))
        + F.least(hundred, part("avg_engagement", 50.0)) * F.lit(float(weights["engagement"]))
        + F.least(hundred, part("dei_ratio", 0.5) * 100) * F.lit(float(weights["diversity"]))
        + (hundred - F.least(hundred, part("avg_absenteeism", 10.0) * 10)) * F.lit(float(weights["absenteeism"]))
        + F.least(hundred, part("avg_mobility_conf", 0.5) * 100) * F.lit(float(weights["mobility"]))
        + (hundred - F.least(hundred, part("avg_flight_risk", 40.0))) * F.lit(float(weights["flight_risk"]))
        + (hundred - F.least(hundred, part("avg_comp_anomaly", 1.0) * 20)) * F.lit(float(weights["comp_anomaly"]))
    )
    return F.round(total, 2)


def unit_input_means(base: DataFrame, binding: ColumnBinding, by: Sequence[str] = ()) -> DataFrame:
    """Unit means of absence, engagement and hiring velocity; the NULL unit is its own group."""
    unit = binding("business_unit")
    return base.groupBy(*[quoted(c) for c in by], passthrough(base, unit).alias(unit)).agg(
        F.avg(numeric(base, binding("absence_days_90d"))).alias("avg_absenteeism"),
        F.avg(numeric(base, binding("engagement_score"))).alias("avg_engagement"),
        F.avg(numeric(base, binding("hiring_velocity_score"))).alias("avg_hiring_velocity"),
    )


def unit_score_means(scores: DataFrame, base: DataFrame, binding: ColumnBinding, by: Sequence[str] = ()) -> DataFrame:
    """Per (``by``..., unit) mean of each score over employee-matched pairs of score and base rows.

    ``scores`` has the employee id, the ``by`` columns and one column per score part (NULL where
    a row does not carry that score).
    """
    emp, unit = binding("employee_id"), binding("business_unit")
    keys = [emp, *by]
    parts = [score for _, score in SCORE_PARTS]
    sums = (
        scores.where(F.col(emp).isNotNull())
        .groupBy(*[quoted(c) for c in keys])
        .agg(*[F.sum(p).alias(f"s_{p}") for p in parts], *[F.count(p).alias(f"c_{p}") for p in parts])
    )
    pairs = (
        base.where(quoted(emp).isNotNull())
        .groupBy(*[quoted(c) for c in keys], passthrough(base, unit).alias(unit))
        .agg(F.count(F.lit(1)).alias("m"))
    )
    joined = pairs.join(sums, keys, "inner")
    agg = joined.groupBy(*[quoted(c) for c in by], quoted(unit)).agg(
        *[F.sum(F.col("m") * F.col(f"s_{p}")).alias(f"n_{p}") for p in parts],
        *[F.sum(F.col("m") * F.col(f"c_{p}")).alias(f"d_{p}") for p in parts],
    )
    return agg.select(
        *[quoted(c) for c in by],
        quoted(unit),
        *[safe_ratio(F.col(f"n_{p}"), F.col(f"d_{p}")).alias(name) for name, p in SCORE_PARTS],
    )


def assemble_health(
    inputs: DataFrame,
    score_means: DataFrame,
    dei_ratio: Column,
    forecast_hc: Column,
    binding: ColumnBinding,
    weights: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Attach score means to unit input means by equality (the NULL unit matches nothing) and score."""
    unit = binding("business_unit")
    joined = inputs.join(score_means, [*by, unit], "left").withColumn("dei_ratio", dei_ratio).withColumn(
        "forecast_hc", forecast_hc
    )
    return joined.select(
        *[quoted(c) for c in by],
        quoted(unit),
        health_score(weights).alias("workforce_health_score"),
        "avg_attrition_risk",
        "avg_engagement",
        "avg_absenteeism",
        "dei_ratio",
        "forecast_hc",
    )


def workforce_health(
    attrition_df: DataFrame,
    demand_df: DataFrame,
    flight_df: DataFrame,
    mobility_df: DataFrame,
    dei_df: DataFrame,
    comp_df: DataFrame,
    base_df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    weights: Mapping[str, float] = HEALTH_WEIGHTS,
) -> DataFrame:
    """Health score per business unit from the six results and the snapshot they came from.

    ``dei_ratio`` and ``forecast_hc`` are the all-time maxima of the two forecasts, the same for
    every unit; they are scalar subqueries, not joins.
    """
    check_weights(weights)
    emp = binding("employee_id")
    parts = [score for _, score in SCORE_PARTS]
    sources = [attrition_df, flight_df, mobility_df, comp_df]
    frames = []
    for i, (source, part) in enumerate(zip(sources, parts)):
        frames.append(
            source.select(
                quoted(emp).alias(emp),
                *[
                    (F.col(part).cast("double") if j == i else F.lit(None).cast("double")).alias(p)
                    for j, p in enumerate(parts)
                ],
            )
        )
    scores = frames[0]
    for frame in frames[1:]:
        scores = scores.unionByName(frame)
    means = unit_score_means(scores, base_df, binding)
    inputs = unit_input_means(base_df, binding)
    dei_ratio = dei_df.agg(F.max("forecast_diversity_ratio")).scalar()
    forecast_hc = demand_df.agg(F.max("forecast_headcount")).scalar()
    return assemble_health(inputs, means, dei_ratio, forecast_hc, binding, weights)


def health_score_by_month(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    weights: Mapping[str, float] = HEALTH_WEIGHTS,
    growth_factor: float = 1.01,
    improvement_rate: float = 0.01,
) -> DataFrame:
    """The health score per business unit computed separately within each snapshot month.

    Every input and intermediate result is restricted to the month: band statistics, employee
    pairs and the two forecasts, which within one month are that month's actual times the factor.
    """
    date = binding("event_date")
    rows = df.where(quoted(date).isNotNull()).withColumn("month", month_start(quoted(date)))
    return workforce_health_from_snapshot(rows, binding, weights, growth_factor, improvement_rate, by=["month"])


def workforce_health_from_snapshot(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    weights: Mapping[str, float] = HEALTH_WEIGHTS,
    growth_factor: float = 1.01,
    improvement_rate: float = 0.01,
    features: Sequence[str] = ATTRITION_FEATURES,
    feature_weights: Sequence[float] = ATTRITION_WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """:func:`workforce_health` computed straight from the snapshot, optionally within groups.

    One scan feeds the band statistics (broadcast); one computes all four row scores and the
    unit inputs and aggregates them once by (``by``..., employee, unit).  Per-employee score
    totals come from a window over that aggregate, which holds at most one row per unit for any
    employee.  Without ``by`` the two forecast maxima come from the monthly forecasts (a third
    scan); with ``by`` (one month per group) they are the group's own headcount and mean
    diversity times the factors, taken from the same aggregate.
    """
    check_weights(weights)
    emp, unit = binding("employee_id"), binding("business_unit")
    keys = list(by)
    inputs = {
        "absence": binding("absence_days_90d"),
        "engagement": binding("engagement_score"),
        "velocity": binding("hiring_velocity_score"),
        "headcount": binding("headcount"),
        "diversity": binding("diversity_ratio"),
    }
    roles = (
        "tenure_months", "performance_rating", "absence_days_90d", "engagement_score", "top_performer_flag",
        "critical_role_flag", "leadership_pipeline_flag", "hiring_velocity_score", "business_unit", "headcount",
        "diversity_ratio",
    )
    needed = {binding(r) for r in (*roles, *features)}
    carry = sorted(c for c in needed if c in df.columns and c not in keys)
    rows = compensation_anomaly(df, binding, by=keys, carry=carry)
    parts = {
        "risk_60_days": attrition_columns(rows, binding, features, feature_weights)["risk_60_days"],
        "flight_risk_score": flight_risk_columns(rows, binding)["flight_risk_score"],
        "mobility_confidence": mobility_columns(rows, binding)["mobility_confidence"],
        "anomaly_score": F.col("anomaly_score"),
        **{name: numeric(rows, col) for name, col in inputs.items()},
    }
    values = rows.select(
        *[quoted(k) for k in keys],
        quoted(emp).alias(emp),
        passthrough(rows, unit).alias(unit),
        *[col.alias(name) for name, col in parts.items()],
    )
    pairs = values.groupBy(*keys, emp, unit).agg(
        F.count(F.lit(1)).alias("m"),
        *[F.sum(name).alias(f"s_{name}") for name in parts],
        *[F.count(name).alias(f"c_{name}") for name in parts],
    )
    per_employee = Window.partitionBy(*keys, emp)
    scores = [score for _, score in SCORE_PARTS]
    totals = pairs.select(
        "*",
        *[F.sum(f"s_{p}").over(per_employee).alias(f"ts_{p}") for p in scores],
        *[F.sum(f"c_{p}").over(per_employee).alias(f"tc_{p}") for p in scores],
    )
    matched = F.col(emp).isNotNull()
    per_unit = totals.groupBy(*keys, unit).agg(
        *[F.sum(f"s_{name}").alias(f"n_{name}") for name in inputs],
        *[F.sum(f"c_{name}").alias(f"d_{name}") for name in inputs],
        *[F.sum(F.when(matched, F.col("m") * F.col(f"ts_{p}"))).alias(f"n_{p}") for p in scores],
        *[F.sum(F.when(matched, F.col("m") * F.col(f"tc_{p}"))).alias(f"d_{p}") for p in scores],
    )
    known_unit = F.col(unit).isNotNull()
    means = per_unit.select(
        *keys,
        quoted(unit),
        safe_ratio(F.col("n_absence"), F.col("d_absence")).alias("avg_absenteeism"),
        safe_ratio(F.col("n_engagement"), F.col("d_engagement")).alias("avg_engagement"),
        safe_ratio(F.col("n_velocity"), F.col("d_velocity")).alias("avg_hiring_velocity"),
        *[F.when(known_unit, safe_ratio(F.col(f"n_{p}"), F.col(f"d_{p}"))).alias(name) for name, p in SCORE_PARTS],
        "n_headcount",
        "d_headcount",
        "n_diversity",
        "d_diversity",
    )
    if keys:
        group = Window.partitionBy(*keys)
        head = F.when(F.sum("d_headcount").over(group) > 0, F.sum("n_headcount").over(group))
        diversity = safe_ratio(F.sum("n_diversity").over(group), F.sum("d_diversity").over(group))
        forecast_hc = F.round(head * F.lit(float(growth_factor)), 0)
        dei_ratio = F.round(diversity * F.lit(1 + improvement_rate), 4)
    else:
        dei_ratio = diversity_forecast(df, binding, improvement_rate).agg(F.max("forecast_diversity_ratio")).scalar()
        forecast_hc = demand_forecast(df, binding, growth_factor).agg(F.max("forecast_headcount")).scalar()
    scored = means.withColumn("dei_ratio", dei_ratio).withColumn("forecast_hc", forecast_hc)
    return scored.select(
        *keys,
        quoted(unit),
        health_score(weights).alias("workforce_health_score"),
        "avg_attrition_risk",
        "avg_engagement",
        "avg_absenteeism",
        "dei_ratio",
        "forecast_hc",
    )
