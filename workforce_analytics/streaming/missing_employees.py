"""Watch the snapshot loads as a stream and report employees who vanish from them without a recorded separation.

Each micro-batch stores which employees it has rows of in which months.  The report is read from all batches so far: an
absence shows as soon as a later month has arrived without the employee, and is corrected or goes when a late
record fills it.  A repeated batch replaces its own rows (see ``batches``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.functions.expressions import month_start
from workforce_analytics.operators.latest import real_employee
from workforce_analytics.streaming.batches import create_folder, read_batches, write_batch

PRESENCE = T.StructType([T.StructField("Employee_ID", T.LongType()), T.StructField("month", T.DateType())])


@dataclass(frozen=True)
class WatchPaths:
    presence: str
    checkpoint: str


def months_present(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Months in which each real employee has a snapshot."""
    dated = df.where(real_employee(binding) & quoted(binding("event_date")).isNotNull())
    return dated.select(
        quoted(binding("employee_id")).cast("long").alias("Employee_ID"), month_start(quoted(binding("event_date"))).alias("month")
    ).distinct()


def absences(present: DataFrame, separations: DataFrame) -> DataFrame:
    """Unbroken runs of months without an employee who was there before.

    One row per run: its first month, its length, and the month of return, NULL if the employee is still missing in the latest
    month of all.  Not reported if the employee has a termination date up to the end of the first month.
    """
    latest = present.agg(F.max("month")).scalar()
    back = F.lead("month").over(Window.partitionBy("Employee_ID").orderBy("month"))
    gaps = present.distinct().select(
        "Employee_ID", F.add_months("month", 1).alias("missing_from"), back.alias("returned"), latest.alias("latest")
    )
    until = F.coalesce("returned", F.add_months("latest", 1))
    gaps = gaps.withColumn("months_missing", F.months_between(until, "missing_from").cast("int")).where("months_missing > 0")
    first_end = separations.groupBy("Employee_ID").agg(F.min("Termination_Date").alias("ended"))
    left = F.coalesce(F.col("ended") <= F.last_day("missing_from"), F.lit(False))
    return gaps.join(first_end, "Employee_ID", "left").where(~left).select("Employee_ID", "missing_from", "months_missing", "returned")


def start_watch(stream: DataFrame, paths: WatchPaths, binding: ColumnBinding = GOLD_BINDING, available_now: bool = True):
    """Start the watch over a streaming frame of snapshot records."""
    create_folder(stream.sparkSession, paths.presence, PRESENCE)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(months_present(batch, binding), paths.presence, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def missing_employees(spark: SparkSession, paths: WatchPaths, separations: DataFrame) -> DataFrame:
    """The report as it stands."""
    return absences(read_batches(spark, paths.presence, PRESENCE), separations)
