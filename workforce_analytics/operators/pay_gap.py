"""The gender pay gap that grade, function and tenure leave unexplained."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.operators.current import with_demographics

GAP_SCHEMA = "employees BIGINT, women BIGINT, raw_gap_pct DOUBLE, adjusted_gap_pct DOUBLE, std_error DOUBLE"


def pay_cells(df: DataFrame, employees: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """What a regression of log pay needs to know about current employees, per grade, function and gender."""
    grade, function = quoted(binding("pay_band")), quoted(binding("job_family"))
    people = with_demographics(df, employees, binding)
    pay, tenure = numeric(people, binding("compensation_amount")), numeric(people, binding("tenure_months"))
    complete = (pay > 0) & tenure.isNotNull() & ~F.isnan(tenure) & grade.isNotNull() & function.isNotNull()
    rows = people.where(F.col("gender").isin("F", "M") & complete).select(
        grade.alias("grade"), function.alias("function"), (F.col("gender") == "F").alias("woman"), tenure.alias("t"), F.log(pay).alias("y")
    )
    n = F.count(F.lit(1))
    return rows.groupBy("grade", "function", "woman").agg(
        n.alias("n"),
        F.avg("t").alias("t"),
        F.avg("y").alias("y"),
        (n * F.var_pop("t")).alias("tt"),
        (n * F.covar_pop("t", "y")).alias("ty"),
        (n * F.var_pop("y")).alias("yy"),
    )


def fit_gap(cells: Sequence[Row]) -> tuple[int, int, float | None, float | None, float | None]:
    """Least squares of log pay on gender, tenure, grade and function, from :func:`pay_cells`.

    Within a cell only tenure and pay vary, so one more row stands for all that variation, and the fit equals
    that over single employees.  The gender coefficient is taken from what the other regressors leave of
    gender; if they leave nothing there is no coefficient.
    """
    n = np.array([c["n"] for c in cells], float)
    woman = np.array([c["woman"] for c in cells], float)
    total, women = int(n.sum()), int((n * woman).sum())
    if women in (0, total):
        return total, women, None, None, None
    y, t = (np.array([c[k] for c in cells]) for k in ("y", "t"))
    tt, ty, yy = (sum(c[k] for c in cells) for k in ("tt", "ty", "yy"))
    raw = np.average(y, weights=n * woman) - np.average(y, weights=n * (1 - woman))
    t = t - np.average(t, weights=n)
    scale = np.sqrt((tt + n @ t**2) / total) or 1.0
    levels = [np.unique([c[k] for c in cells], return_inverse=True)[1] for k in ("grade", "function")]
    others = np.column_stack([np.ones(len(n)), t / scale, *[np.eye(k.max() + 1)[k] for k in levels]])
    weight, within = np.sqrt(n), np.sqrt(tt)
    others = np.vstack([others * weight[:, None], np.zeros(others.shape[1])])
    others[-1, 1] = within / scale
    gender = np.append(woman * weight, 0.0)
    pay = np.append((y - np.average(y, weights=n)) * weight, ty / within if within else 0.0)
    fitted, _, rank, _ = np.linalg.lstsq(others, np.column_stack([gender, pay]), rcond=1e-10)
    gender, pay = (np.column_stack([gender, pay]) - others @ fitted).T
    left = gender @ gender
    if left < 1e-9 * women:
        return total, women, percent(raw), None, None
    effect = gender @ pay / left
    freedom = total - int(rank) - 1
    noise = np.sum((pay - effect * gender) ** 2) + max(yy - (ty**2 / tt if tt else 0.0), 0.0)
    return total, women, percent(raw), percent(effect), float(np.sqrt(noise / freedom / left)) if freedom > 0 else None


def percent(log_difference: float) -> float:
    """How much less women earn, in percent of men's pay."""
    return float(-100 * np.expm1(log_difference))


def adjusted_pay_gap(df: DataFrame, employees: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """One row: the raw and the adjusted gender pay gap of current employees, with the standard error of
    the gender coefficient.

    Spark reduces the employees to one row per grade, function and gender.  Those rows, as many as the pay scale
    and the list of functions allow, are collected for the fit.
    """
    return df.sparkSession.createDataFrame([fit_gap(pay_cells(df, employees, binding).collect())], GAP_SCHEMA)
