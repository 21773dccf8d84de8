-- Rows, late rows and worst delay per snapshot month (DuckDB, UTC dates).
WITH d AS (
  SELECT CAST(date_trunc('month', Snapshot_Date) AS DATE) AS snapshot_month,
         CAST(CAST(timezone('UTC', Load_Timestamp) AS DATE) - Snapshot_Date AS INTEGER) AS days_late
  FROM fact_workforce_snapshot
)
SELECT snapshot_month, COUNT(*) AS rows,
       CASE WHEN snapshot_month IS NULL THEN NULL ELSE COUNT(*) FILTER (WHERE days_late > 7) END AS late_rows,
       MAX(days_late) AS max_days_late
FROM d GROUP BY 1
