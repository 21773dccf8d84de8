-- Snapshot rows of the 360 days before 2026-12-31 (DuckDB).
SELECT * FROM fact_workforce_snapshot WHERE Snapshot_Date >= DATE '2026-12-31' - INTERVAL 360 DAY
