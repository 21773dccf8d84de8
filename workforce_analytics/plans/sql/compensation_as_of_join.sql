-- Latest compensation record on or before each snapshot date (DuckDB).
WITH p AS (
  SELECT Employee_ID, Snapshot_Date AS pay_date, MAX(CAST(Base_Pay_Amount AS DOUBLE)) AS base_pay
  FROM fact_compensation_snapshot GROUP BY 1, 2
), keys AS (
  SELECT DISTINCT Employee_ID, Snapshot_Date FROM fact_workforce_snapshot
), best AS (
  SELECT k.Employee_ID, k.Snapshot_Date, MAX(p.pay_date) AS pay_date
  FROM keys k JOIN p ON k.Employee_ID = p.Employee_ID AND p.pay_date <= k.Snapshot_Date GROUP BY 1, 2
)
SELECT w.Record_ID, w.Employee_ID, w.Snapshot_Date, b.pay_date, p.base_pay
FROM fact_workforce_snapshot w
LEFT JOIN best b ON w.Employee_ID = b.Employee_ID AND w.Snapshot_Date = b.Snapshot_Date
LEFT JOIN p ON p.Employee_ID = b.Employee_ID AND p.pay_date = b.pay_date
