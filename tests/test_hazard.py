"""Hazard factors against the partial likelihood written out person by person, on made-up employees."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from workforce_analytics.operators.hazard import leaving_hazard_factors

FACT = "Record_ID long, Employee_ID long, Snapshot_Date date, Load_Timestamp timestamp, HR_Sector string, Attr_tenure double, Attr_prmtn int"
SEPS = "Employee_ID long, Termination_Date date"
START = dt.date(2024, 1, 31)


def made_up_people(rng, n=120):
    """Per employee: snapshots (day, first feature, second feature), day of leaving or None, and first date."""
    people = []
    for _ in range(n):
        days = [0, *sorted(rng.sample(range(10, 200, 10), 4))]
        snapshots = [(d, rng.choice([None, math.nan, rng.gauss(0, 1)]) if d else rng.gauss(0, 1), rng.choice([None, 0, 1, 2])) for d in days]
        left = rng.choice([None, rng.randrange(5, 220, 5)])
        people.append((snapshots, left, START + dt.timedelta(days=rng.randrange(50))))
    return people


def tables(spark, people):
    rows = []
    for emp, (snapshots, _, start) in enumerate(people):
        for day, a, b in snapshots:
            date = start + dt.timedelta(days=day)
            rows.append((len(rows), emp, date, dt.datetime.combine(date, dt.time(1)), "u", a, b))
    left = [(emp, start + dt.timedelta(days=left)) for emp, (_, left, start) in enumerate(people) if left is not None]
    return spark.createDataFrame(rows, FACT), spark.createDataFrame(left, SEPS)


def likelihood(people, coefficients):
    def known(snapshots, day):
        found = [None, None]
        for d, *values in snapshots:
            if d <= day:
                found = [old if v is None or math.isnan(v) else v for old, v in zip(found, values, strict=True)]
        return None if None in found else float(np.dot(found, coefficients))

    times = [(snapshots, left if left is not None else snapshots[-1][0], left is not None) for snapshots, left, _ in people]
    total = 0.0
    for snapshots, time, event in times:
        own = known(snapshots, time)
        if event and own is not None:
            at_risk = [known(s, time) for s, t, _ in times if t >= time]
            total += own - math.log(sum(math.exp(x) for x in at_risk if x is not None))
    return total


def test_coefficients_maximise_the_partial_likelihood(spark):
    people = made_up_people(random.Random(8))
    rows = leaving_hazard_factors(*tables(spark, people), features=["tenure_months", "promotion_count_12m"]).collect()
    assert [r["feature"] for r in rows] == ["Attr_tenure", "Attr_prmtn"]
    best = np.array([r["coefficient"] for r in rows])
    assert [r["hazard_ratio"] for r in rows] == pytest.approx(np.exp(best))
    h = 1e-3
    steps = np.eye(2) * h
    slope = [(likelihood(people, best + s) - likelihood(people, best - s)) / (2 * h) for s in steps]
    assert slope == pytest.approx([0, 0], abs=1e-4)
    curve = [[(likelihood(people, best + s + t) - likelihood(people, best + s - t) - likelihood(people, best - s + t) + likelihood(people, best - s - t)) / (4 * h * h) for t in steps] for s in steps]
    assert [r["std_error"] for r in rows] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(-np.array(curve)))), rel=1e-3)


def test_no_unique_answer_gives_nulls(spark):
    alike = [([(0, 1.0, i % 2), (90, 1.0, i % 2)], 30 + i if i < 5 else None, START) for i in range(20)]  # one feature never changes
    apart = [([(0, float(i % 3), 1 if i < 5 else 0), (90, float(i % 3), 1 if i < 5 else 0)], 30 + i if i < 5 else None, START) for i in range(20)]  # only leavers were promoted
    for people in (alike, apart):
        rows = leaving_hazard_factors(*tables(spark, people), features=["tenure_months", "promotion_count_12m"]).collect()
        assert [tuple(r)[1:] for r in rows] == [(None, None, None)] * 2
