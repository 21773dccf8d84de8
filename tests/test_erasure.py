"""Erasing leavers takes their rows from every table and nothing else."""

from __future__ import annotations

import datetime as dt

from workforce_analytics.plans import erasure
from workforce_analytics.sources.workspace import scratch_database

OLD, NEW = dt.date(2020, 5, 1), dt.date(2025, 1, 31)


def test_only_long_gone_people_go(spark):
    # Made-up people: 1 is gone, 2 was hired again, 3 left lately, 4 left twice; 99999999 is an open position.
    separations = spark.createDataFrame(
        [(1, OLD), (1, OLD), (2, OLD), (3, NEW), (4, OLD), (4, NEW), (99999999, OLD)], "Employee_ID LONG, Termination_Date DATE"
    )
    workforce = spark.createDataFrame(
        [(1, OLD, "a"), (1, None, "a"), (2, OLD, "b"), (2, NEW, "b"), (None, OLD, "c"), (None, OLD, "c"), (99999999, OLD, None)],
        "Employee_ID LONG, Snapshot_Date DATE, `a note` STRING",
    )
    tables = {"workforce": workforce, "separations": separations}

    def run(tables, database):
        expired = erasure.expired_leavers(tables["workforce"], tables["separations"], "2024-12-31")
        return {tuple(r) for r in erasure.erase(tables, {name: f"{database}.{name}" for name in tables}, expired).collect()}

    database = scratch_database(spark, "erased")
    assert run(tables, database) == {("workforce", 7, 2, 5, 1), ("separations", 7, 2, 5, 1)}
    left = {name: spark.table(f"{database}.{name}") for name in tables}
    assert left["workforce"].schema == workforce.schema
    assert sorted(map(tuple, left["workforce"].collect()), key=str) == sorted(
        (tuple(r) for r in workforce.collect() if r["Employee_ID"] != 1), key=str
    )
    assert run(left, scratch_database(spark, "erased")) == {("workforce", 5, 0, 5, 0), ("separations", 5, 0, 5, 0)}
