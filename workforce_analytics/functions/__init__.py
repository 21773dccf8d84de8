"""Column-level helpers: name binding, numeric coercion and shared expressions."""

from workforce_analytics.functions.columns import (
    GOLD_BINDING,
    LOGICAL_COLUMNS,
    SNAPSHOT_BINDING,
    ColumnBinding,
    as_double,
    bind_columns,
    coerce_to_double,
    ensure_columns,
    find_column,
    numeric,
    quoted,
)
from workforce_analytics.functions.expressions import (
    OPEN_POSITION_ID,
    band,
    band_rank,
    clamp,
    gender_key,
    month_start,
    month_timestamp,
    safe_ratio,
    unit_key,
)

__all__ = [
    "GOLD_BINDING",
    "LOGICAL_COLUMNS",
    "OPEN_POSITION_ID",
    "SNAPSHOT_BINDING",
    "ColumnBinding",
    "as_double",
    "band",
    "band_rank",
    "bind_columns",
    "clamp",
    "coerce_to_double",
    "ensure_columns",
    "find_column",
    "gender_key",
    "month_start",
    "month_timestamp",
    "numeric",
    "quoted",
    "safe_ratio",
    "unit_key",
]
