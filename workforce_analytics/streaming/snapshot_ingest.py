"""Stream workforce snapshot loads into a curated table with one latest version per key.

Records can arrive late, out of order and twice.  The curated table shows, per (employee,
snapshot date), the row with the greatest load timestamp and then record id, which is the
same whatever the arrival order.  Rows without an employee id or a date go unchanged to a
quarantine folder.  Progress lives in the stream's checkpoint and a repeated batch replaces its own
rows (see ``batches``), so a stopped job resumes without losing or doubling any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, quoted
from workforce_analytics.operators.latest import latest_rows, load_order
from workforce_analytics.streaming.batches import create_folder, read_batches, write_batch


@dataclass(frozen=True)
class IngestPaths:
    curated: str
    quarantine: str
    checkpoint: str


def snapshot_batch_writer(paths: IngestPaths, binding: ColumnBinding = GOLD_BINDING):
    """The ``foreachBatch`` function that quarantines keyless rows and keeps the latest of the rest."""
    keys = [binding("employee_id"), binding("event_date")]

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = quoted(keys[0]).isNotNull() & quoted(keys[1]).isNotNull()
        write_batch(batch.where(~keyed), paths.quarantine, batch_id)
        write_batch(latest_rows(batch.where(keyed), keys, load_order(binding)), paths.curated, batch_id)

    return write


def prepare(spark: SparkSession, paths: IngestPaths, schema: StructType) -> None:
    """Create the curated and quarantine folders if they are missing."""
    create_folder(spark, paths.curated, schema)
    create_folder(spark, paths.quarantine, schema)


def start_snapshot_ingest(
    stream: DataFrame, paths: IngestPaths, binding: ColumnBinding = GOLD_BINDING, available_now: bool = True
):
    """Start the ingest query over a streaming frame of snapshot records."""
    prepare(stream.sparkSession, paths, stream.schema)
    writer = stream.writeStream.foreachBatch(snapshot_batch_writer(paths, binding)).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def curated_rows(spark: SparkSession, paths: IngestPaths, schema: StructType, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """The curated table as it stands: the latest row of each employee and date, with the source's columns."""
    keys = [binding("employee_id"), binding("event_date")]
    return latest_rows(read_batches(spark, paths.curated, schema), keys, load_order(binding))


def quarantined_rows(spark: SparkSession, paths: IngestPaths, schema: StructType) -> DataFrame:
    """Rows set aside for lacking an employee id or a snapshot date, unchanged."""
    return read_batches(spark, paths.quarantine, schema)
