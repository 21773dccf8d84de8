"""Erase people who left long ago from every table that holds personal data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.expressions import OPEN_POSITION_ID
from workforce_analytics.sources.sinks import stage, write_table

PERSON = "Employee_ID"


def expired_leavers(workforce: DataFrame, separations: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Ids of people whose last termination lies before ``cutoff`` and who have no snapshot since, as
    people hired again have."""
    day = F.lit(str(cutoff)).cast("date")
    left = separations.where(F.col(PERSON) != OPEN_POSITION_ID).groupBy(PERSON).agg(F.max("Termination_Date").alias("ended"))
    return left.where(F.col("ended") < day).join(workforce.where(F.col("Snapshot_Date") >= day), PERSON, "left_anti").select(PERSON)


def erase(tables: Mapping[str, DataFrame], targets: Mapping[str, str], expired: DataFrame) -> DataFrame:
    """Write each of ``tables`` to the table that ``targets`` names for it, without the rows of ``expired``.

    The ids are staged first, so all tables lose the same people even if a source changes meanwhile.
    Other rows stay as they are, those without an id included.  Returns rows before, erased and after, and the
    people erased, for each table.
    """
    expired = stage(expired, "expired-leavers")
    reports = []
    for name, table in tables.items():
        write_table(table.join(expired, PERSON, "left_anti").select(table.columns), targets[name])
        rows = F.count(F.lit(1))
        gone = table.join(expired, PERSON, "left_semi").agg(rows.alias("rows_erased"), F.count_distinct(PERSON).alias("employees_erased"))
        reports.append(
            gone.select(
                F.lit(name).alias("table_name"),
                table.agg(rows).scalar().alias("rows_before"),
                "rows_erased",
                table.sparkSession.table(targets[name]).agg(rows).scalar().alias("rows_after"),
                "employees_erased",
            )
        )
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
