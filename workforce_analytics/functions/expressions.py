"""Column expressions shared by the workforce operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id that marks an open (unfilled) position rather than a person.
OPEN_POSITION_ID = 99999999

WHITE_SPACE = " \t\n\v\f\r"

# Risk labels, lowest first.
LOW, MEDIUM, HIGH = "Low", "Medium", "High"
BAND_RANK = {LOW: 0, MEDIUM: 1, HIGH: 2}


def band(score: Column, high: float, medium: float) -> Column:
    """High at ``high`` or above, Medium at ``medium`` or above, otherwise Low (NULL is Low)."""
    return F.when(score >= F.lit(high), F.lit(HIGH)).when(score >= F.lit(medium), F.lit(MEDIUM)).otherwise(F.lit(LOW))


def band_rank(label: Column) -> Column:
    """0, 1, 2 for Low, Medium, High."""
    return F.when(label == HIGH, 2).when(label == MEDIUM, 1).when(label == LOW, 0)


def clamp(value: Column, low: float, high: float) -> Column:
    """``least(high, greatest(low, value))``; NaN counts above every number, so it clamps to ``high``."""
    return F.least(F.lit(float(high)), F.greatest(F.lit(float(low)), value))


def month_start(date: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(date, "month")


def month_timestamp(date: Column) -> Column:
    """First day of the month at midnight in the session time zone, as a timestamp."""
    return F.date_trunc("month", date)


def text_key(text: Column) -> Column:
    """A text with case and surrounding white space ignored; NULL stays NULL."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))


def unit_key(unit: Column) -> Column:
    """What variants of a business unit's name have in common."""
    return text_key(unit)


def gender_key(gender: Column) -> Column:
    """F/Female -> F, M/Male -> M, any other value -> X, NULL stays NULL; case and white space ignored."""
    g = F.lower(F.btrim(gender, F.lit(WHITE_SPACE)))
    return (
        F.when(gender.isNull(), F.lit(None).cast("string"))
        .when(g.isin("f", "female"), F.lit("F"))
        .when(g.isin("m", "male"), F.lit("M"))
        .otherwise(F.lit("X"))
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL (never raises under ANSI)."""
    return F.when(denominator != 0, numerator / denominator)
