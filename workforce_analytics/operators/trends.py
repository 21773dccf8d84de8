"""Monthly series with a trailing moving-average forecast.

The snapshot is first reduced to one row per month (a partial/final hash aggregate, so the
shuffle carries one row per month and task); the three-row window then runs over that small
series.  With ``by`` columns the window is partitioned and never crosses groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.functions.expressions import month_timestamp, safe_ratio


def moving_average(value: str, order: Column, by: Sequence[str] = (), rows: int = 3) -> Column:
    """Mean of ``value`` over this row and the ``rows - 1`` rows before it; NULLs skipped."""
    window = Window.partitionBy(*[quoted(c) for c in by]).orderBy(order).rowsBetween(-(rows - 1), 0)
    return F.avg(value).over(window)


def monthly_forecast(
    df: DataFrame,
    date: str,
    value: Column,
    how: str,
    actual_name: str,
    forecast_name: str,
    scale: float,
    digits: int,
    by: Sequence[str] = (),
    rows: int = 3,
) -> DataFrame:
    """One row per (``by``..., month) with the monthly aggregate and its scaled moving average.

    Months are ordered ascending with the NULL month first; the window counts rows, so gaps
    between months are spanned and the first rows have shorter windows.
    """
    aggregate = {"sum": F.sum, "avg": F.avg}[how]
    monthly = df.groupBy(*[quoted(c) for c in by], month_timestamp(quoted(date)).alias("forecast_month")).agg(
        aggregate(value).alias(actual_name)
    )
    order = F.col("forecast_month").asc_nulls_first()
    forecast = F.round(moving_average(actual_name, order, by, rows) * F.lit(float(scale)), digits)
    return monthly.select(*[quoted(c) for c in by], "forecast_month", actual_name, forecast.alias(forecast_name))


def demand_forecast(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    growth_factor: float = 1.01,
    by: Sequence[str] = (),
) -> DataFrame:
    """Monthly headcount (sum of the headcount column) and its 3-month moving average times ``growth_factor``."""
    return monthly_forecast(
        df,
        binding("event_date"),
        numeric(df, binding("headcount")),
        "sum",
        "actual_headcount",
        "forecast_headcount",
        growth_factor,
        0,
        by,
    )


def diversity_forecast(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    improvement_rate: float = 0.01,
    by: Sequence[str] = (),
) -> DataFrame:
    """Monthly mean diversity ratio and its 3-month moving average times ``1 + improvement_rate``."""
    return monthly_forecast(
        df,
        binding("event_date"),
        numeric(df, binding("diversity_ratio")),
        "avg",
        "actual_diversity_ratio",
        "forecast_diversity_ratio",
        1 + improvement_rate,
        4,
        by,
    )


def forecast_backtest(forecast: DataFrame) -> DataFrame:
    """Compare each month's headcount forecast with the following month's actual headcount.

    Only dated months take part; the last month has no successor and is left out.
    """
    dated = forecast.where(F.col("forecast_month").isNotNull())
    window = Window.orderBy("forecast_month")
    paired = dated.select(
        "forecast_month",
        "forecast_headcount",
        F.lead("forecast_month").over(window).alias("next_month"),
        F.lead("actual_headcount").over(window).alias("next_actual"),
    ).where(F.col("next_month").isNotNull())
    error = F.col("next_actual") - F.col("forecast_headcount")
    return paired.select(
        "forecast_month",
        "forecast_headcount",
        "next_month",
        "next_actual",
        error.alias("error"),
        F.round(safe_ratio(F.abs(error), F.col("next_actual")) * F.lit(100.0), 2).alias("abs_pct_error"),
    )
