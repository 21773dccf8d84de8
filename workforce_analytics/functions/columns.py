"""Binding of logical workforce columns to physical names, defaults and numeric coercion.

A workforce table can carry its columns under any physical names.  Operators ask for
*logical* roles (``employee_id``, ``tenure_months`` ...) and a :class:`ColumnBinding`
resolves each role to the physical column; a role without a mapping resolves to itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 22 logical columns of a workforce snapshot, in their documented order.
LOGICAL_COLUMNS = (
    "employee_id",
    "event_date",
    "tenure_months",
    "salary_change_pct",
    "promotion_count_12m",
    "performance_rating",
    "manager_changes_12m",
    "internal_moves_12m",
    "absence_days_90d",
    "engagement_score",
    "location",
    "job_family",
    "top_performer_flag",
    "critical_role_flag",
    "leadership_pipeline_flag",
    "current_role",
    "headcount",
    "diversity_ratio",
    "compensation_amount",
    "pay_band",
    "business_unit",
    "hiring_velocity_score",
)


@dataclass(frozen=True)
class ColumnBinding:
    """Maps logical column roles to physical column names; unmapped roles map to themselves."""

    mapping: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, logical: str) -> str:
        return self.mapping.get(logical, logical)

    def names(self, logicals: Iterable[str]) -> list[str]:
        return [self(name) for name in logicals]


# Physical names of the HR gold-layer workforce fact (the "strict" source model).
# Attr_prmtn serves both as promotions and as hiring velocity.
GOLD_BINDING = ColumnBinding(
    {
        "employee_id": "Employee_ID",
        "event_date": "Snapshot_Date",
        "tenure_months": "Attr_tenure",
        "salary_change_pct": "Attr_change_in_inflation",
        "promotion_count_12m": "Attr_prmtn",
        "performance_rating": "Attr_rating_high",
        "manager_changes_12m": "Attr_mgr_change",
        "internal_moves_12m": "Attr_ltral",
        "absence_days_90d": "HC_Total_Days_On_Leave",
        "engagement_score": "Attr_OV_Engagement",
        "location": "Location_Description",
        "job_family": "Employee_Function",
        "top_performer_flag": "Potential",
        "critical_role_flag": "Eligibility_for_Scorecard_Flag",
        "leadership_pipeline_flag": "Attr_OV_Talent_Development",
        "current_role": "Position_Title",
        "headcount": "FTE_Factor",
        "diversity_ratio": "Attr_OV_Inclusion",
        "compensation_amount": "Wage",
        "pay_band": "GS",
        "business_unit": "HR_Sector",
        "hiring_velocity_score": "Attr_prmtn",
        "record_id": "Record_ID",
        "load_timestamp": "Load_Timestamp",
        "job_code": "Job_Code",
    }
)

# Logical names as physical names, with the date under ``snapshot_date`` (the flattened star).
SNAPSHOT_BINDING = ColumnBinding({"event_date": "snapshot_date"})


def quoted(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def find_column(df: DataFrame, name: str) -> str | None:
    """The input's own name for ``name`` as Spark resolves it, or None when absent.

    Exact matches win; otherwise the match ignores case unless the session is case-sensitive.
    """
    columns = df.columns
    if name in columns:
        return name
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    if case_sensitive:
        return None
    lowered = [c for c in columns if c.lower() == name.lower()]
    return lowered[0] if lowered else None


def bind_columns(df: DataFrame, binding: ColumnBinding, logicals: Iterable[str] = LOGICAL_COLUMNS) -> DataFrame:
    """Project a table onto logical column names, values and types unchanged."""
    return df.select([quoted(binding(name)).alias(name) for name in logicals])


def ensure_columns(df: DataFrame, names: Iterable[str], default: float = 0.0) -> DataFrame:
    """Append each absent column as the constant ``default`` (a double); present columns stay as they are.

    Presence is judged the way Spark resolves names, so ``wage`` finds an existing ``Wage``.
    """
    missing: list[str] = []
    for name in names:
        if find_column(df, name) is None and name not in missing:
            missing.append(name)
    if not missing:
        return df
    return df.select("*", *[F.lit(float(default)).alias(name) for name in missing])


def as_double(column: Column) -> Column:
    """Coerce to double; text that is not a number becomes NULL whatever the ANSI setting."""
    return column.try_cast("double")


def coerce_to_double(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the listed columns to double in place, keeping column order."""
    targets = {find_column(df, name) for name in names} - {None}
    return df.select(
        [as_double(quoted(c)).alias(c) if c in targets else quoted(c) for c in df.columns]
    )


def numeric(df: DataFrame, name: str, default: float = 0.0) -> Column:
    """The named input as a double, or the constant ``default`` when the input lacks it."""
    found = find_column(df, name)
    if found is None:
        return F.lit(float(default))
    return as_double(quoted(found))


def passthrough(df: DataFrame, name: str, default: float = 0.0) -> Column:
    """The named input unchanged, or the constant ``default`` when the input lacks it."""
    found = find_column(df, name)
    if found is None:
        return F.lit(float(default))
    return quoted(found)
