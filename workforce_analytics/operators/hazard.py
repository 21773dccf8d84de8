"""How much each attrition feature raises or lowers the risk of leaving, by Cox regression.

On every day after their start on which somebody leaves, leavers are compared with everyone who was still there, by the
features known of each at that time.  A person's features stay the same from one snapshot to the next, so the rows
are spells: what is known from one day to another.  For given coefficients, a spell adds to the sums of the people at
risk on its first day and takes the same away after its last.  One aggregation per step of the
optimiser therefore gives the sums of all days, a table of days rather than people, which the driver solves.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.operators.latest import latest_per_employee_date
from workforce_analytics.operators.retention import lifetimes
from workforce_analytics.operators.scores import ATTRITION_FEATURES
from workforce_analytics.sources.workspace import ensure_checkpoint_dir

RESULT = "feature string, coefficient double, hazard_ratio double, std_error double"

# An optimum is reached in a few steps if there is one; coefficients that still grow then have none.
MAX_STEPS = 25


def spells(df: DataFrame, separations: DataFrame, features: Sequence[str], binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Periods in which all of an employee's features are known and stay the same.

    ``x0``, ``x1`` ... are the features' latest known values; ``enter`` and ``leave`` are the first day and the one after the
    last, counted from the start; ``left`` is 1 if the employee leaves on the last day.
    """
    emp, date = binding("employee_id"), binding("event_date")
    rows = latest_per_employee_date(df, binding)
    timeline = Window.partitionBy(emp).orderBy(date)
    known = []
    for i, feature in enumerate(features):
        value = numeric(rows, binding(feature))
        known.append(F.last(F.when(~F.isnan(value), value), ignorenulls=True).over(timeline).alias(f"x{i}"))
    rows = rows.select(quoted(emp), quoted(date).alias("_day"), F.lead(quoted(date)).over(timeline).alias("_next"), *known)
    lives = lifetimes(df, separations, binding).select(emp, "start", "days", "event")
    enter, end = F.datediff("_day", "start"), F.col("days") + 1
    leave = F.least(F.coalesce(F.datediff("_next", "start"), end), end)
    periods = rows.join(lives, emp).select(
        enter.alias("enter"), leave.alias("leave"), F.when(leave == end, F.col("event")).otherwise(0).alias("left"), *[f"x{i}" for i in range(len(features))]
    )
    return periods.where("enter < leave").dropna()


def _risk_sums(rows: DataFrame, values: list, coefficients: np.ndarray, days: np.ndarray) -> np.ndarray:
    """For each of ``days``, sums over the people at risk: of their relative risk, and of it times each feature and pair of features."""
    weight = F.exp(sum((value * float(c) for value, c in zip(values, coefficients, strict=True)), F.lit(0.0)))
    pairs = [a * b for a, b in combinations_with_replacement(values, 2)]
    terms = rows.select(
        F.explode(F.array(F.struct(F.col("enter").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("leave").alias("day"), F.lit(-1).alias("sign")))).alias("at"),
        weight.alias("weight"),
        *[term.alias(f"t{i}") for i, term in enumerate([*values, *pairs])],
    )
    signed = F.col("at.sign") * F.col("weight")
    sums = [F.sum(signed), *(F.sum(signed * F.col(f"t{i}")) for i in range(len(values) + len(pairs)))]
    changes = np.array(terms.groupBy("at.day").agg(*sums).collect(), float)
    changes = changes[np.argsort(changes[:, 0])]
    return np.cumsum(changes[:, 1:], axis=0)[np.searchsorted(changes[:, 0], days, side="right") - 1]


def cox_regression(rows: DataFrame, n_features: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors over :func:`spells`, equal event times by Breslow's form.

    None if the likelihood has no unique finite maximum.
    """
    names = [f"x{i}" for i in range(n_features)]
    moments = rows.agg(*(f(n) for n in names for f in (F.avg, F.stddev_pop))).first()
    centre, spread = np.array(moments[::2], float), np.array(moments[1::2], float)
    if not (spread > 0).all():  # a constant feature, or no rows
        return None
    values = [(F.col(n) - float(c)) / float(s) for n, c, s in zip(names, centre, spread, strict=True)]
    events = np.array(rows.where("left = 1").groupBy(F.col("leave") - 1).agg(F.count("*"), *map(F.sum, values)).collect(), float)
    if not len(events):
        return None
    days, leavers, observed = events[:, 0], events[:, 1], events[:, 2:].sum(axis=0)
    upper = np.triu_indices(n_features)

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = _risk_sums(rows, values, coefficients, days)
        mean = sums[:, 1 : n_features + 1] / sums[:, :1]
        second = np.zeros((len(days), n_features, n_features))
        second[:, upper[0], upper[1]] = second[:, upper[1], upper[0]] = sums[:, n_features + 1 :] / sums[:, :1]
        spread_at_risk = second - mean[:, :, None] * mean[:, None, :]
        likelihood = float(observed @ coefficients - leavers @ np.log(sums[:, 0]))
        return likelihood, observed - leavers @ mean, np.tensordot(leavers, spread_at_risk, 1)

    coefficients = np.zeros(n_features)
    likelihood, slope, information = evaluate(coefficients)
    for _ in range(MAX_STEPS):
        strengths = np.linalg.eigvalsh(information)
        if not np.isfinite(strengths).all() or strengths[0] <= 1e-9 * max(strengths[-1], leavers.sum()):
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < 1e-9:
            return coefficients / spread, np.sqrt(np.diag(np.linalg.inv(information))) / spread
        while True:
            found = evaluate(coefficients + step)
            if found[0] >= likelihood - 1e-9 * abs(likelihood) or np.abs(step).max() < 1e-9:
                break
            step = step / 2
        coefficients = coefficients + step
        likelihood, slope, information = found
    return None


def leaving_hazard_factors(
    df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING, features: Sequence[str] = ATTRITION_FEATURES
) -> DataFrame:
    """Effect of each attrition feature on the risk of leaving: one row per feature, by its column name.

    ``hazard_ratio`` is the factor by which one unit more of the feature multiplies the risk.  All figures are NULL if the data have no
    unique answer, for example if a feature never changes or all leavers share a value that nobody else has.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    fitted = cox_regression(spells(df, separations, features, binding).checkpoint(), len(features))
    names = [binding(feature) for feature in features]
    if fitted is None:
        return spark.createDataFrame([(name, None, None, None) for name in names], RESULT)
    rows = [(name, float(c), float(np.exp(c)), float(e)) for name, c, e in zip(names, *fitted, strict=True)]
    return spark.createDataFrame(rows, RESULT)
