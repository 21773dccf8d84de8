"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import SQL_DIR, assert_same_rows, reference_sql
from workforce_analytics.plans import reports, runs

# Columns whose last bits depend on summation order are compared with a tolerance.
TOLERANCE = 1e-9

# Dates that the reference SQL states and the jobs take as a parameter.
DATES = {
    "history_filter": {"as_of": "2026-12-31"},
    "curate_snapshot": {"as_of": "2026-12-31"},
    "leaver_erasure": {"cutoff": "2024-12-31"},
}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, name):
    query = getattr(reports, name, None) or getattr(runs, name)
    assert_same_rows(query(spark, sf_dir, **DATES.get(name, {})), sf_dir, reference_sql(name), TOLERANCE)
