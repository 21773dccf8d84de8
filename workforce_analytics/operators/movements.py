"""Who joined, left or changed unit from month to month, and where that leads.

Each employee's months form one timeline, from which a row per (employee, month) says where the
person was the month before and where they are now.  Those rows are counted at once into flows, one
row per month and pair of units; every report here reads the flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.functions.expressions import month_start, unit_key
from workforce_analytics.operators.latest import real_employee
from workforce_analytics.sources.workspace import ensure_checkpoint_dir


def units_by_month(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """One row per real employee (``emp``) and ``month`` with a snapshot, with the ``unit`` of the latest
    row up to the month's end that names one."""
    date, unit = quoted(binding("event_date")), quoted(binding("business_unit"))
    named = F.struct(date, quoted(binding("load_timestamp")), quoted(binding("record_id")), unit_key(unit).alias("unit"))
    months = (
        df.where(real_employee(binding) & date.isNotNull())
        .groupBy(quoted(binding("employee_id")).alias("emp"), month_start(date).alias("month"))
        .agg(F.max(F.when(unit.isNotNull(), named))["unit"].alias("unit"))
    )
    so_far = Window.partitionBy("emp").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("unit", F.last("unit", ignorenulls=True).over(so_far))


def _flow(month: Column, was: bool, from_unit: Column, now: bool, to_unit: Column) -> Column:
    return F.struct(
        month.alias("month"), F.lit(was).alias("was"), from_unit.alias("from_unit"), F.lit(now).alias("now"), to_unit.alias("to_unit")
    )


def monthly_flows(df: DataFrame, separations: DataFrame | None = None, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Employees per month and way they took since the month before.

    ``was`` and ``now`` say whether they were present the month before and are now, ``from_unit`` and
    ``to_unit`` where.  ``recorded`` is true for leavers with a separation up to the month's end.  The
    table's first month is left out, since nobody knows who was there before it.
    """
    timeline = Window.partitionBy("emp").orderBy("month")
    rows = units_by_month(df, binding).select(
        "*",
        F.lag("month").over(timeline).alias("_before"),
        F.lead("month").over(timeline).alias("_after"),
        F.lead("unit").over(timeline).alias("_next_unit"),
    )
    month, unit, nowhere = F.col("month"), F.col("unit"), F.lit(None).cast("string")
    following = F.add_months(month, 1)
    stays = F.coalesce(F.col("_after") == following, F.lit(False))
    joins = ~F.coalesce(F.col("_before") == F.add_months(month, -1), F.lit(False))
    onward = F.when(stays, _flow(following, True, unit, True, F.col("_next_unit"))).otherwise(
        _flow(following, True, unit, False, nowhere)
    )
    ways = F.array_compact(F.array(onward, F.when(joins, _flow(month, False, nowhere, True, unit))))
    moves = rows.select("emp", F.inline(ways))
    recorded = F.lit(False)
    if separations is not None:
        ended = separations.groupBy(F.col("Employee_ID").alias("emp")).agg(F.min("Termination_Date").alias("_ended"))
        moves = moves.join(ended, "emp", "left")
        recorded = ~F.col("now") & F.coalesce(F.col("_ended") <= F.last_day("month"), F.lit(False))
    dated = df.where(real_employee(binding)).agg(
        F.min(month_start(quoted(binding("event_date")))).alias("first"), F.max(month_start(quoted(binding("event_date")))).alias("last")
    )
    known = (F.col("month") > dated.select("first").scalar()) & (F.col("month") <= dated.select("last").scalar())
    counted = moves.groupBy("month", "was", "from_unit", "now", "to_unit", recorded.alias("recorded"))
    return counted.agg(F.count(F.lit(1)).alias("employees")).where(known)


def bridge(flows: DataFrame) -> DataFrame:
    """Opening and closing headcount per unit and month, and what lies between them."""
    moved = F.col("was") & F.col("now") & ~F.col("from_unit").eqNullSafe(F.col("to_unit"))

    def side(unit: str, opening: bool) -> Column:
        return F.struct(F.col(unit).alias("unit"), F.lit(opening).alias("opens"))

    sides = F.array_compact(F.array(F.when(F.col("was"), side("from_unit", True)), F.when(F.col("now"), side("to_unit", False))))
    rows = flows.select("month", "was", "now", "recorded", "employees", moved.alias("moved"), F.inline(sides))

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("employees")).otherwise(0)).alias(name)

    opens = F.col("opens")
    return rows.groupBy("unit", "month").agg(
        total(opens, "opening"),
        total(~opens & ~F.col("was"), "joined"),
        total(~opens & F.col("moved"), "moved_in"),
        total(opens & F.col("moved"), "moved_out"),
        total(opens & ~F.col("now"), "leavers"),
        total(opens & ~F.col("now") & ~F.col("recorded"), "unrecorded_leavers"),
        total(~opens, "closing"),
    )


def headcount_bridge(df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Each month's headcount change per business unit: joiners, moves between units and leavers, with
    the leavers that no separation explains.  Employees without a known unit form the NULL unit."""
    return bridge(monthly_flows(df, separations, binding))


def headcount_projection(df: DataFrame, months_ahead: int = 12, base_months: int = 12, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Headcount per unit in the months after the data, if people go on joining, moving and leaving as
    in the last ``base_months`` months.

    The flows between units are checkpointed, and so is every projected month, because each needs the one
    before it.  These tables hold a row per pair of units at most, whatever the number of employees.
    """
    ensure_checkpoint_dir(df.sparkSession)
    last = df.where(real_employee(binding)).agg(F.max(month_start(quoted(binding("event_date"))))).scalar()
    flows = monthly_flows(df, binding=binding).withColumn("last", last)
    flows = flows.where(F.col("month") > F.add_months("last", -base_months)).checkpoint()
    units = (
        bridge(flows)
        .groupBy("unit", last.alias("last"))
        .agg(F.sum("opening").alias("opened"), F.sum("leavers").alias("left"), (F.sum("joined") / base_months).alias("joiners"))
    )
    closing = flows.where(F.col("now") & (F.col("month") == F.col("last"))).groupBy(F.col("to_unit").alias("at")).agg(
        F.sum("employees").cast("double").alias("headcount")
    )
    state = units.join(closing, F.col("unit").eqNullSafe(F.col("at")), "left").select(
        "unit",
        "last",
        "joiners",
        F.when(F.col("opened") > 0, F.col("left") / F.col("opened")).otherwise(0.0).alias("leave_rate"),
        F.coalesce("headcount", F.lit(0.0)).alias("headcount"),
        F.lit(0.0).alias("expected_leavers"),
    ).checkpoint()
    # Units that nobody was in at the start of a month keep everyone.
    shares = (
        flows.where(F.col("was") & F.col("now")).groupBy("from_unit", "to_unit").agg(F.sum("employees").alias("went"))
        .join(units.select("unit", "opened"), F.col("from_unit").eqNullSafe(F.col("unit")))
        .select("from_unit", "to_unit", (F.col("went") / F.col("opened")).alias("share"))
        .unionByName(units.where("opened = 0").select(F.col("unit").alias("from_unit"), F.col("unit").alias("to_unit"), F.lit(1.0).alias("share")))
        .checkpoint()
    )
    projected = []
    for ahead in range(1, months_ahead + 1):
        arrivals = (
            shares.join(state.select("unit", "headcount"), F.col("from_unit").eqNullSafe(F.col("unit")))
            .groupBy(F.col("to_unit").alias("at"))
            .agg(F.sum(F.col("headcount") * F.col("share")).alias("stayed"))
        )
        state = state.join(arrivals, F.col("unit").eqNullSafe(F.col("at")), "left").select(
            "unit",
            "last",
            "joiners",
            "leave_rate",
            (F.coalesce("stayed", F.lit(0.0)) + F.col("joiners")).alias("headcount"),
            (F.col("headcount") * F.col("leave_rate")).alias("expected_leavers"),
        ).checkpoint()
        projected.append(state.withColumn("ahead", F.lit(ahead)))
    months = projected[0]
    for later in projected[1:]:
        months = months.unionByName(later)
    return months.select("unit", F.add_months("last", F.col("ahead")).alias("month"), "headcount", "expected_leavers")
