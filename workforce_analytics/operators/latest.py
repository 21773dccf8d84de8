"""Pick the latest version of a row per key.

``row_number() == 1`` over a key window is planned by Spark as a partial group limit before
the shuffle and a final one after it, so each task ships at most one row per key.  A hot key,
such as the open-position id holding a tenth of all rows, costs one row per task, not a
single huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.functions.expressions import OPEN_POSITION_ID


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first row by ``order``.  Rows with equal ordering
    values must be identical copies for the pick to be deterministic."""
    window = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(*order)
    picked = df.withColumn("_pick", F.row_number().over(window))
    return picked.where(F.col("_pick") == 1).drop("_pick")


def load_order(binding: ColumnBinding = GOLD_BINDING) -> list[Column]:
    """Latest load first: greatest load timestamp, then greatest record id."""
    return [quoted(binding("load_timestamp")).desc(), quoted(binding("record_id")).desc()]


def real_employee(binding: ColumnBinding = GOLD_BINDING) -> Column:
    """Rows of a person: the employee id is present and is not the open-position id."""
    emp = quoted(binding("employee_id"))
    return emp.isNotNull() & (emp != F.lit(OPEN_POSITION_ID))


def latest_per_employee_date(
    df: DataFrame, binding: ColumnBinding = GOLD_BINDING, include_open_positions: bool = False
) -> DataFrame:
    """The latest-loaded row of each (employee, snapshot date), both non-NULL."""
    emp, date = binding("employee_id"), binding("event_date")
    keep = quoted(emp).isNotNull() & quoted(date).isNotNull()
    if not include_open_positions:
        keep = keep & real_employee(binding)
    return latest_rows(df.where(keep), [emp, date], load_order(binding))


def current_snapshots(
    df: DataFrame, binding: ColumnBinding = GOLD_BINDING, include_open_positions: bool = False
) -> DataFrame:
    """Each employee's latest row: greatest snapshot date (NULL dates ignored), then latest load."""
    emp, date = binding("employee_id"), binding("event_date")
    keep = quoted(emp).isNotNull() & quoted(date).isNotNull()
    if not include_open_positions:
        keep = keep & real_employee(binding)
    return latest_rows(df.where(keep), [emp], [quoted(date).desc(), *load_order(binding)])


def latest_snapshot_per_employee(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Current state of every employee id, the open-position id included, all columns unchanged."""
    return current_snapshots(df, binding, include_open_positions=True)
