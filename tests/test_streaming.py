"""Streaming ingest resumes without loss or duplication and ignores arrival order."""

from __future__ import annotations

from pyspark.sql import functions as F

from workforce_analytics.operators import latest
from workforce_analytics.operators.retention import latest_separations
from workforce_analytics.plans import reports, runs
from workforce_analytics.streaming import missing_employees, separations_stream, snapshot_ingest


def _land(frame, folder, parts, prefix):
    """Write ``frame`` as ``parts`` files in reverse load order (late and out of order)."""
    chunks = frame.withColumn("_chunk", F.abs(F.hash(frame.columns[0])) % parts)
    for i in reversed(range(parts)):
        chunks.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{folder}/{prefix}-{i}")


def _stream(spark, folder, schema, glob):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{glob}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_ingest_resumes(spark, tmp_path, data_root):
    fact = reports.workforce(spark, str(data_root / "sf0.001"))
    landing = tmp_path / "landing"
    paths = snapshot_ingest.IngestPaths(str(tmp_path / "curated"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    _land(fact, landing, 3, "first")
    snapshot_ingest.start_snapshot_ingest(_stream(spark, landing, fact.schema, "first-*/*.parquet"), paths).awaitTermination()
    # A second delivery of every record arrives after a restart from the same checkpoint.
    _land(fact, landing, 2, "again")
    stream = _stream(spark, landing, fact.schema, "*/*.parquet")
    snapshot_ingest.start_snapshot_ingest(stream, paths).awaitTermination()

    curated = snapshot_ingest.curated_rows(spark, paths, fact.schema)
    expected = latest.latest_per_employee_date(fact, include_open_positions=True)
    assert _rows(curated) == _rows(expected)
    quarantined = snapshot_ingest.quarantined_rows(spark, paths, fact.schema)
    keyless = fact.where(F.col("Employee_ID").isNull() | F.col("Snapshot_Date").isNull())
    assert _rows(quarantined) == sorted(_rows(keyless) * 2)


def test_small_files_share_a_batch(spark, tmp_path, data_root):
    fact = reports.workforce(spark, str(data_root / "sf0.001"))
    fact.repartition(6).write.parquet(str(tmp_path / "fact_workforce_snapshot.parquet"))
    sizes = []
    stream = runs._table_stream(spark, str(tmp_path), "fact_workforce_snapshot")
    writer = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True)
    writer.option("checkpointLocation", str(tmp_path / "k")).start().awaitTermination()
    assert sizes == [fact.count()]


def test_replayed_batch_changes_nothing(spark, tmp_path, data_root):
    fact = reports.workforce(spark, str(data_root / "sf0.001"))
    paths = snapshot_ingest.IngestPaths(str(tmp_path / "c"), str(tmp_path / "q"), str(tmp_path / "k"))
    snapshot_ingest.prepare(spark, paths, fact.schema)
    write = snapshot_ingest.snapshot_batch_writer(paths)
    write(fact, 0)
    first = _rows(snapshot_ingest.curated_rows(spark, paths, fact.schema))
    write(fact, 0)
    assert _rows(snapshot_ingest.curated_rows(spark, paths, fact.schema)) == first
    assert snapshot_ingest.quarantined_rows(spark, paths, fact.schema).count() == fact.where(
        F.col("Employee_ID").isNull() | F.col("Snapshot_Date").isNull()
    ).count()


def test_leaver_counts_match_batch(spark, tmp_path, data_root):
    seps = reports.separations(spark, str(data_root / "sf0.01"))
    landing = tmp_path / "landing"
    paths = separations_stream.LeaverPaths(str(tmp_path / "s"), str(tmp_path / "m"), str(tmp_path / "k"))
    _land(seps, landing, 2, "first")
    separations_stream.start_leaver_counts(_stream(spark, landing, seps.schema, "first-*/*.parquet"), paths).awaitTermination()
    _land(seps, landing, 3, "later")
    separations_stream.start_leaver_counts(_stream(spark, landing, seps.schema, "*/*.parquet"), paths).awaitTermination()
    got = separations_stream.leaver_counts(spark, paths)
    one = latest_separations(seps)
    want = one.groupBy(F.trunc("Termination_Date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("separations"),
        F.count_if((F.col("Termination_Reason") == "Voluntary") & (F.col("Regretted_Flag") == F.lit(True))).alias("regretted_voluntary"),
    )
    assert _rows(got) == _rows(want)


def test_many_batches_store_every_record_once(spark, tmp_path, data_root):
    fact = reports.workforce(spark, str(data_root / "sf0.001")).where("Employee_ID % 10 = 1").cache()
    paths = snapshot_ingest.IngestPaths(str(tmp_path / "c"), str(tmp_path / "q"), str(tmp_path / "k"))
    snapshot_ingest.prepare(spark, paths, fact.schema)
    write = snapshot_ingest.snapshot_batch_writer(paths)
    for batch_id in [0, 1, 1, 2, 3, 4, 4, 5, 6, 7]:  # batches 1 and 4 run twice
        write(fact.where(F.pmod(F.hash("Record_ID"), F.lit(8)) == 7 - batch_id), batch_id)
    assert spark.read.parquet(paths.curated).count() <= fact.where("Snapshot_Date IS NOT NULL").count()
    expected = latest.latest_per_employee_date(fact, include_open_positions=True)
    assert _rows(snapshot_ingest.curated_rows(spark, paths, fact.schema)) == _rows(expected)


def test_replayed_leavers_are_counted_once(spark, tmp_path, data_root):
    records = reports.separations(spark, str(data_root / "sf0.001"))
    paths = separations_stream.LeaverPaths(str(tmp_path / "s"), str(tmp_path / "m"), str(tmp_path / "k"))
    write = separations_stream.leaver_batch_writer(paths, records.schema)
    for batch_id in (0, 1, 1):
        write(records.where(F.pmod(F.hash("Separation_ID"), F.lit(2)) == batch_id), batch_id)
    assert _rows(separations_stream.leaver_counts(spark, paths)) == _rows(separations_stream.monthly_counts(records))


def test_absences_are_reported_corrected_and_withdrawn(spark, tmp_path):
    # Made-up months of two employees; employee 2 leaves in April.
    def load(emp, *months):
        frame = spark.createDataFrame([(emp, m) for m in months], "Employee_ID long, month int")
        return frame.selectExpr("Employee_ID", "make_date(2024, month, 15) AS Snapshot_Date")

    paths = missing_employees.WatchPaths(str(tmp_path / "p"), str(tmp_path / "k"))
    left = spark.sql("SELECT 2L AS Employee_ID, DATE'2024-04-30' AS Termination_Date")

    def arrive(name, frame):
        frame.coalesce(1).write.parquet(str(tmp_path / "landing" / name))
        missing_employees.start_watch(_stream(spark, tmp_path / "landing", frame.schema, "*/*.parquet"), paths).awaitTermination()
        report = missing_employees.missing_employees(spark, paths, left).collect()
        return sorted((r["Employee_ID"], r["missing_from"].month, r["months_missing"], r["returned"] and r["returned"].month) for r in report)

    assert arrive("a", load(1, 1, 2).union(load(2, 1, 2, 3))) == [(1, 3, 1, None)]
    assert arrive("b", load(2, 5)) == [(1, 3, 3, None)]  # the gap of employee 2 begins with the recorded separation
    assert arrive("c", load(1, 6)) == [(1, 3, 3, 6)]
    assert arrive("d", load(1, 4)) == [(1, 3, 1, 4), (1, 5, 1, 6)]
    assert arrive("e", load(1, 3, 4, 5)) == []
