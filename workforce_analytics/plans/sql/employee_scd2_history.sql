-- Validity intervals of the employee dimension (DuckDB).
WITH r AS (SELECT DISTINCT * FROM dim_employee),
d AS (SELECT DISTINCT Employee_ID, Snapshot_Date FROM dim_employee),
n AS (SELECT *, LEAD(Snapshot_Date) OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date) AS valid_to FROM d)
SELECT r.*, r.Snapshot_Date AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM r JOIN n ON r.Employee_ID = n.Employee_ID AND r.Snapshot_Date = n.Snapshot_Date
