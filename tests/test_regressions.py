"""Regressions fitted together are those that MLlib finds one by one."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from workforce_analytics.operators.regressions import Regression, Setting, fit_together

FIRST, SECOND = dt.date(2025, 1, 31), dt.date(2025, 2, 28)


@pytest.fixture(scope="module")
def rows(spark):
    draw, made = random.Random(5), []
    for i in range(3000):
        a, b = draw.gauss(-40, 3), draw.choice([1.0, 2.0, 7.0])
        left = int(draw.random() < 0.05 + 0.3 * (a > -40) + 0.05 * b)
        made.append(((FIRST, SECOND)[i % 3 > 0], left, None if i % 11 == 0 else a, b, 4.0, None))
    return spark.createDataFrame(made, "day date, left int, a double, b double, same double, none double").repartition(3)


def test_same_optimum_as_one_by_one(rows, tmp_path):
    settings = [Setting(day, reg, net) for day in (SECOND, FIRST) for reg, net in ((0.001, 0.0), (0.1, 0.0), (0.02, 0.5))]
    for setting, found in zip(settings, fit_together(rows, "day", "left", ["a", "b", "same", "none"], settings), strict=True):
        learnt = rows.where(F.col("day") <= F.lit(setting.until))
        median = statistics.median_low(r["a"] for r in learnt.collect() if r["a"] is not None)
        assert found.inputs["a"][0] == pytest.approx(median, rel=1e-7) and found.inputs["b"][0] == 2.0
        assert found.inputs["same"][1] == found.inputs["none"][1] == 0.0
        vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(learnt.fillna({"a": median}))
        single = LogisticRegression(labelCol="left", regParam=setting.reg_param, elasticNetParam=setting.elastic_net, tol=1e-12).fit(vectors)
        assert [found.inputs[c][1] for c in "ab"] == pytest.approx(list(single.coefficients), abs=1e-4)
        assert found.intercept == pytest.approx(single.intercept, abs=1e-3)
    found.save(rows.sparkSession, f"{tmp_path}/kept")
    assert Regression.load(rows.sparkSession, f"{tmp_path}/kept") == found


def test_rows_are_read_a_few_times_for_all_settings(spark, rows):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    settings = [Setting(SECOND, 0.001 * (i + 1)) for i in range(12)]
    fit_together(rows.mapInArrow(counted, rows.schema), "day", "left", ["a", "b"], settings)
    assert reads.value <= 16 * 3000  # twelve separate fits read them over a hundred times


def test_equal_labels_and_no_rows(rows):
    stayed, = fit_together(rows.withColumn("left", F.lit(0)), "day", "left", ["a"], [Setting(FIRST)])
    assert rows.select(stayed.probability().alias("p")).distinct().first()["p"] == 0.0
    with pytest.raises(ValueError, match="no rows to learn from"):
        fit_together(rows, "day", "left", ["a"], [Setting(dt.date(2020, 1, 1))])
