"""Seven hand-made snapshot rows (made up for the tests) with known results, in logical column names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workforce_analytics.functions.columns import SNAPSHOT_BINDING

BINDING = SNAPSHOT_BINDING

_D = T.DoubleType()
SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        *[
            T.StructField(name, _D)
            for name in (
                "tenure_months",
                "salary_change_pct",
                "promotion_count_12m",
                "performance_rating",
                "manager_changes_12m",
                "internal_moves_12m",
                "absence_days_90d",
                "engagement_score",
                "top_performer_flag",
                "critical_role_flag",
                "leadership_pipeline_flag",
            )
        ],
        T.StructField("current_role", T.StringType()),
        T.StructField("headcount", _D),
        T.StructField("diversity_ratio", _D),
        T.StructField("compensation_amount", _D),
        T.StructField("pay_band", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("hiring_velocity_score", _D),
    ]
)

N = None
ROWS = [
    (1, dt.date(2024, 1, 31), 120.0, 5.0, 0.0, 4.5, 1.0, 0.0, 10.0, 20.0, 1.0, 1.0, 1.0, "Eng", 1.0, 0.5, 100.0, "A", "X", 60.0),
    (1, dt.date(2024, 2, 29), 125.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, "Eng", 1.0, 0.25, 100.0, "A", "Y", 60.0),
    (2, dt.date(2024, 1, 31), 1.0, 0.0, 1.0, 3.5, 0.0, 1.0, 2.0, 90.0, 0.0, 0.0, 0.0, "Ops", 0.5, 0.75, 100.0, "A", "X", 150.0),
    (3, dt.date(2024, 2, 29), 80.0, 2.0, 0.0, 2.0, 1.0, 0.0, 4.0, 10.0, 0.0, 1.0, 1.0, "Ops", 49.0, 0.5, 200.0, "A", "Y", 40.0),
    (4, dt.date(2024, 5, 31), N, N, N, N, N, N, N, N, N, N, N, "Fin", 100.0, 0.25, N, "A", "X", N),
    (5, dt.date(2024, 6, 30), 200.0, 0.0, 0.0, 5.0, 0.0, 0.0, 20.0, 10.0, 0.0, 0.0, 0.0, N, 10.0, 0.125, 500.0, "B", N, 20.0),
    (6, N, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 100.0, 0.0, 0.0, 0.0, "Fin", 2.0, 1.0, 900.0, N, "Y", 80.0),
]


def golden(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROWS, SCHEMA)
