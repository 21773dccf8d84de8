-- Realised monthly attrition (DuckDB).
WITH p AS (
  SELECT CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month,
         COUNT(DISTINCT Employee_ID) FILTER (WHERE Employee_ID <> 99999999) AS employees
  FROM fact_workforce_snapshot WHERE Snapshot_Date IS NOT NULL GROUP BY 1
), l AS (
  SELECT CAST(date_trunc('month', Termination_Date) AS DATE) AS month, COUNT(DISTINCT Employee_ID) AS leavers,
         COUNT(DISTINCT Employee_ID) FILTER (WHERE Termination_Reason = 'Voluntary') AS voluntary_leavers
  FROM separations GROUP BY 1
)
SELECT p.month, p.employees, COALESCE(l.leavers, 0) AS leavers, COALESCE(l.voluntary_leavers, 0) AS voluntary_leavers,
       CASE WHEN p.employees = 0 THEN NULL ELSE COALESCE(l.leavers, 0) / p.employees END AS attrition_rate
FROM p LEFT JOIN l ON p.month = l.month
