"""Writing results to tables: overwrite, append, partitioned writes and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import quoted
from workforce_analytics.operators.latest import latest_rows
from workforce_analytics.sources.workspace import work_path

# Save modes Spark accepts for a table write.
WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def check_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode {mode!r} is not one of {', '.join(WRITE_MODES)}")


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to catalog table ``target``.

    ``overwrite`` replaces the rows and the schema; ``append`` adds rows and fails, leaving the
    target unchanged, when the frame has a column the target lacks.  For Delta tables the
    schema is replaced explicitly with ``overwriteSchema``.
    """
    check_write_mode(mode)
    writer = df.write.format(fmt).mode(mode)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target)


def overwrite_partition(df: DataFrame, target: str, column: str, value: int) -> None:
    """Make ``df`` the content of one partition of ``target``, which is partitioned by the integer ``column`` alone."""
    spark = df.sparkSession
    names = [quoted(c) for c in spark.table(target).columns if c != column]
    spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (`{column}` = {value:d}) SELECT * FROM {{rows}}", rows=df.select(names))


def write_by_text(df: DataFrame, target: str, column: str) -> None:
    """Overwrite ``target`` with one partition per value of a text column, whose text is kept exactly.

    A partition's name cannot be an empty text, so rows lie under ``<column>_partition``, which puts an equals sign before
    it; ``column`` itself stays a column of the data.  NULL has a partition of its own.
    """
    by = f"{column}_partition"
    write_table(df.withColumn(by, F.concat(F.lit("="), quoted(column))), target, partition_by=[by])


def rows_by_text(spark: SparkSession, target: str, column: str, value: str | None) -> DataFrame:
    """The rows that :func:`write_by_text` wrote for one value; only its partition is read."""
    by = f"{column}_partition"
    return spark.table(target).where(quoted(by).eqNullSafe(F.lit(None if value is None else "=" + value))).drop(by)


def stage(df: DataFrame, purpose: str, reader: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared work folder and return a frame reading it back, in the
    session ``reader`` if one is given.

    Needed before a table is replaced by a result computed from itself.
    """
    spark = df.sparkSession
    path = work_path(spark, purpose)
    df.write.mode("error").parquet(path)
    return (reader or spark).read.parquet(path)


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every batch row plus every target row whose key occurs in no batch row.

    Keys compare with plain equality, so a NULL key part never matches; repeated keys stay.
    """
    batch_keys = batch.select(*[quoted(k) for k in keys]).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti").select(*[quoted(c) for c in target.columns])
    return kept.unionByName(batch.select(*[quoted(c) for c in target.columns]))


def partition_columns(spark: SparkSession, target: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(target) if c.isPartition]


def touched_partitions(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Rows of ``target`` in the partitions that ``batch`` has rows for; all rows of an unpartitioned table."""
    table, by = spark.table(target), partition_columns(spark, target)
    if not by:
        return table
    values = batch.select(*[quoted(c).alias(f"_in{i}") for i, c in enumerate(by)]).distinct()
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & quoted(c).eqNullSafe(F.col(f"_in{i}"))
    # A table has few partitions; without the broadcast all its rows would be gathered by partition value.
    return table.join(F.broadcast(values), same, "left_semi")


def replace_partitions(spark: SparkSession, target: str, rows: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Stage ``rows``, then put them in place of the partitions of ``target`` that they belong to, or of the
    whole table if it has none.  Returns the table."""
    columns = [quoted(c) for c in spark.table(target).columns]
    if partition_columns(spark, target):
        # A session of its own, as this setting decides what an overwrite deletes.
        apart = spark.newSession()
        apart.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
        apart.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        apart.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
        stage(rows.select(columns), "merge", apart).write.insertInto(target, overwrite=True)
        spark.catalog.refreshTable(target)
    else:
        write_table(stage(rows, "merge"), target, "overwrite", fmt)
    return spark.table(target)


def merge_into(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Keyed upsert of ``batch`` into table ``target``.

    If the target is partitioned, by key columns such as the snapshot date, only the partitions with batch
    rows are read and written.
    """
    check_partitioned_by_key(spark, target, keys)
    return replace_partitions(spark, target, merge_rows(touched_partitions(spark, target, batch), batch, keys), fmt)


def check_partitioned_by_key(spark: SparkSession, target: str, keys: Sequence[str]) -> None:
    """A key must never move from one partition to another, or its old row would stay."""
    if other := set(partition_columns(spark, target)) - set(keys):
        raise ValueError(f"table {target!r} is partitioned by {', '.join(sorted(other))}, which the merge key lacks")


def upsert_latest(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    fmt: str = "parquet",
) -> DataFrame:
    """Upsert keeping one row per key: the batch's latest row for keys in the batch, else the target's.

    Rows with a NULL key part are left out.  ``order`` ranks rows within a key, latest first.
    The target is assumed to hold one row per key already (which this function maintains), so
    only the batch goes through the latest-row window; target rows whose key is not in the batch
    pass through an anti join against the batch keys, broadcast when the batch is small.
    Merging the same batch twice gives the same table.  Partitions are treated as by :func:`merge_into`.
    """
    check_partitioned_by_key(spark, target, keys)
    keep = F.lit(True)
    for k in keys:
        keep = keep & quoted(k).isNotNull()
    current = touched_partitions(spark, target, batch.where(keep)).where(keep)
    fresh = latest_rows(batch.where(keep), keys, order).select(*[quoted(c) for c in current.columns])
    untouched = current.join(fresh.select(*[quoted(k) for k in keys]), list(keys), "left_anti")
    merged = untouched.select(*[quoted(c) for c in current.columns]).unionByName(fresh)
    return replace_partitions(spark, target, merged, fmt)
