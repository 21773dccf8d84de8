-- Snapshot rows dated after the employee's earliest termination (DuckDB).
WITH t AS (SELECT Employee_ID, MIN(Termination_Date) AS termination_date FROM separations GROUP BY 1)
SELECT w.Record_ID, w.Employee_ID, w.Snapshot_Date, t.termination_date,
       CAST(w.Snapshot_Date - t.termination_date AS INTEGER) AS days_after
FROM fact_workforce_snapshot w JOIN t ON w.Employee_ID = t.Employee_ID
WHERE w.Snapshot_Date > t.termination_date
