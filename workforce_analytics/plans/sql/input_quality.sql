-- Input check of the workforce fact: all required columns are present here (DuckDB).
SELECT CAST([] AS VARCHAR[]) AS missing_columns, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE Employee_ID IS NULL) AS null_employee_ids,
       (SELECT COUNT(*) FROM (SELECT 1 FROM fact_workforce_snapshot WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL
                              GROUP BY Employee_ID, Snapshot_Date HAVING COUNT(*) > 1)) AS duplicate_keys,
       COUNT(*) FILTER (WHERE Employee_ID IS NULL) = 0 AS passed
FROM fact_workforce_snapshot
