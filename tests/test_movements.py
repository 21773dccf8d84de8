"""Headcount between months and beyond the data, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from workforce_analytics.operators import movements
from workforce_analytics.plans import reports

FACT = "Employee_ID LONG, Snapshot_Date DATE, HR_Sector STRING, Load_Timestamp TIMESTAMP, Record_ID LONG"
LOADED = dt.datetime(2025, 1, 1)


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(e, dt.date.fromisoformat(d), u, LOADED, i) for i, (e, d, u) in enumerate(rows)], FACT
    )


def test_bridge_by_hand(spark):
    # Made-up people: 1 moves to b, 2 leaves without a record, 3 leaves with one, 4 joins, 5 never has a unit.
    fact = snapshots(spark, [
        (1, "2024-01-31", "A"), (1, "2024-02-15", None), (1, "2024-02-29", "b\t"), (2, "2024-01-31", "a "), (3, "2024-01-31", "a"),
        (4, "2024-02-29", "b"), (5, "2024-01-31", None), (5, "2024-02-29", None), (99999999, "2024-02-29", "a"), (None, "2024-02-29", "a"),
    ])
    separations = spark.createDataFrame([(3, dt.date(2024, 2, 29)), (2, dt.date(2024, 3, 1))], "Employee_ID LONG, Termination_Date DATE")
    out = {tuple(r) for r in movements.headcount_bridge(fact, separations).collect()}
    month = dt.date(2024, 2, 1)
    assert out == {("a", month, 3, 0, 0, 1, 2, 1, 0), ("b", month, 0, 1, 1, 0, 0, 0, 2), (None, month, 1, 0, 0, 0, 0, 0, 1)}
    assert movements.headcount_bridge(fact.limit(0), separations).count() == 0


def test_bridge_adds_up(spark, sf_dir):
    out = reports.headcount_bridge(spark, sf_dir)
    assert out.where("closing != opening + joined + moved_in - leavers - moved_out OR unrecorded_leavers > leavers").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_projection_follows_the_flows(spark, data_root, folder):
    fact = reports.workforce(spark, str(data_root / folder))
    places = defaultdict(dict)
    for r in movements.units_by_month(fact).collect():
        places[r["emp"]][r["month"].year * 12 + r["month"].month - 1] = r["unit"]
    months = [m for p in places.values() for m in p]
    first, last = min(months), max(months)
    opened, went, left, joined = Counter(), Counter(), Counter(), Counter()
    for place in places.values():
        for m in range(max(last - 11, first + 1), last + 1):
            if m - 1 in place:
                opened[place[m - 1]] += 1
                if m in place:
                    went[place[m - 1], place[m]] += 1
                else:
                    left[place[m - 1]] += 1
            elif m in place:
                joined[place[m]] += 1
    units = set(opened) | set(joined) | {v for _, v in went}
    for u in units - set(opened):
        went[u, u], opened[u] = 1, 1
    heads = {u: float(sum(last in p and p[last] == u for p in places.values())) for u in units}
    expected = {}
    for ahead in range(1, 13):
        leaving = {u: heads[u] * left[u] / opened[u] for u in units}
        heads = {v: sum(heads[u] * went[u, v] / opened[u] for u in units) + joined[v] / 12 for v in units}
        year, month = divmod(last + ahead, 12)
        expected |= {(u, dt.date(year, month + 1, 1)): (heads[u], leaving[u]) for u in units}
    out = {(r["unit"], r["month"]): (r["headcount"], r["expected_leavers"]) for r in movements.headcount_projection(fact).collect()}
    assert out.keys() == expected.keys()
    assert all(out[k] == pytest.approx(expected[k]) for k in out)
