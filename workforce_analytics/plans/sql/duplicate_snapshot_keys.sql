-- Employee-date keys held by more than one row (DuckDB).
SELECT Employee_ID, Snapshot_Date, COUNT(*) AS row_count, COUNT(DISTINCT Record_ID) AS distinct_records,
       MIN(Load_Timestamp) AS first_load, MAX(Load_Timestamp) AS last_load
FROM fact_workforce_snapshot WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1
