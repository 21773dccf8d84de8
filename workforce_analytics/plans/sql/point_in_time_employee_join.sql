-- Employee-dimension version in effect on each snapshot date (DuckDB).
WITH v AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Email_Address DESC NULLS LAST) AS rn
    FROM dim_employee) WHERE rn = 1
), keys AS (
  SELECT DISTINCT Employee_ID, Snapshot_Date FROM fact_workforce_snapshot
), best AS (
  SELECT k.Employee_ID, k.Snapshot_Date, MAX(v.Snapshot_Date) AS dim_date
  FROM keys k JOIN v ON k.Employee_ID = v.Employee_ID AND v.Snapshot_Date <= k.Snapshot_Date GROUP BY 1, 2
)
SELECT w.Record_ID, w.Employee_ID, w.Snapshot_Date, b.dim_date, v.Gender, v.Ethnicity, v.Email_Address
FROM fact_workforce_snapshot w
LEFT JOIN best b ON w.Employee_ID = b.Employee_ID AND w.Snapshot_Date = b.Snapshot_Date
LEFT JOIN v ON v.Employee_ID = b.Employee_ID AND v.Snapshot_Date = b.dim_date
