-- Distinct rows of the workforce snapshot (DuckDB).
SELECT DISTINCT * FROM fact_workforce_snapshot
