"""Results stay right when one key holds a third of all rows and adaptive execution splits its partition."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from workforce_analytics.plans import reports

TABLES = ("fact_compensation_snapshot", "dim_employee", "dim_job", "separations")


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, sf_dir):
    """A copy of the tables where the open-position id holds a third of the workforce rows."""
    out = tmp_path_factory.mktemp("skewed")
    con = duckdb.connect()
    con.execute(
        f"COPY (SELECT * REPLACE (CASE WHEN Record_ID % 3 = 0 THEN 99999999 ELSE Employee_ID END AS Employee_ID) "
        f"FROM read_parquet('{sf_dir}/fact_workforce_snapshot.parquet')) TO '{out}/fact_workforce_snapshot.parquet' (FORMAT parquet)"
    )
    for name in TABLES:
        con.execute(f"COPY (SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')) TO '{out}/{name}.parquet' (FORMAT parquet)")
    return str(out)


@pytest.fixture()
def split_early(spark):
    """Nothing is small enough to broadcast, and partitions count as skewed from a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_the_open_position_id_is_spread(spark, skewed_dir, split_early):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    placed = reports.star_snapshot(spark, skewed_dir).select("employee_id", F.spark_partition_id().alias("task"))
    shares = [r["count"] for r in placed.groupBy("employee_id", "task").count().where("employee_id = 99999999").collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(shares) < sum(shares) / 2 and len(shares) > 3


def test_rows_of_a_person_stay_together_in_the_star_join(spark, skewed_dir, split_early):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    placed = reports.star_snapshot(spark, skewed_dir).select("employee_id", F.spark_partition_id().alias("task")).distinct()
    most = placed.where("employee_id <> 99999999").groupBy("employee_id").count().agg(F.max("count")).first()[0]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert most == 1
