-- Compensation rows without a snapshot row of the same employee and date (DuckDB).
SELECT * FROM fact_compensation_snapshot c
WHERE NOT EXISTS (SELECT 1 FROM fact_workforce_snapshot w WHERE w.Employee_ID = c.Employee_ID AND w.Snapshot_Date = c.Snapshot_Date)
