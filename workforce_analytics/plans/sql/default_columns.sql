-- The workforce fact with the absent required columns added as 0.0 (DuckDB).
SELECT *, 0e0 AS tenure_months, 0e0 AS engagement_score FROM fact_workforce_snapshot
