"""Stream separation records into monthly counts of leavers and regretted voluntary leavers.

A separation is a distinct (employee, termination date); when it is keyed in twice, the latest
record (greatest creation time, then record id) supplies reason and flag.  Each micro-batch
adds its records and recounts only the months it touched, so late records update their month.  A
repeated batch replaces its own records (see ``batches``) and gives the same counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.functions.expressions import month_start
from workforce_analytics.operators.retention import latest_separations
from workforce_analytics.streaming.batches import create_folder, read_batches, write_batch

VOLUNTARY = "Voluntary"
MONTH = "month"
COUNTS = T.StructType(
    [T.StructField("separations", T.LongType()), T.StructField("regretted_voluntary", T.LongType()), T.StructField(MONTH, T.DateType())]
)


@dataclass(frozen=True)
class LeaverPaths:
    separations: str
    monthly: str
    checkpoint: str


def monthly_counts(separations: DataFrame) -> DataFrame:
    """Separations and regretted voluntary separations per termination month, from records that may repeat."""
    regretted = (F.col("Termination_Reason") == VOLUNTARY) & (F.col("Regretted_Flag") == F.lit(True))
    return (
        latest_separations(separations)
        .groupBy(month_start(F.col("Termination_Date")).alias(MONTH))
        .agg(F.count(F.lit(1)).alias("separations"), F.count_if(regretted).alias("regretted_voluntary"))
    )


def leaver_batch_writer(paths: LeaverPaths, schema: T.StructType):
    """The ``foreachBatch`` function that stores separation records and recounts the touched months."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.separations, batch_id)
        records = read_batches(batch.sparkSession, paths.separations, schema)
        touched = batch.select(month_start(F.col("Termination_Date")).alias(MONTH)).distinct()
        counts = monthly_counts(records.join(F.broadcast(touched), month_start(F.col("Termination_Date")) == F.col(MONTH), "left_semi"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(paths.monthly)

    return write


def start_leaver_counts(stream: DataFrame, paths: LeaverPaths, available_now: bool = True):
    """Start the monthly leaver-count query over a streaming frame of separation records."""
    create_folder(stream.sparkSession, paths.separations, stream.schema)
    writer = stream.writeStream.foreachBatch(leaver_batch_writer(paths, stream.schema)).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def leaver_counts(spark: SparkSession, paths: LeaverPaths) -> DataFrame:
    """The monthly counts as they stand, once a batch has arrived."""
    return spark.read.schema(COUNTS).parquet(paths.monthly).select(MONTH, "separations", "regretted_voluntary")
