-- Realised monthly attrition per normalised unit, leavers placed by their unit at termination (DuckDB).
WITH l AS (
  SELECT Employee_ID, Snapshot_Date, lower(trim(HR_Sector)) AS unit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1
), present AS (
  SELECT unit, CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month, COUNT(DISTINCT Employee_ID) AS employees FROM l GROUP BY 1, 2
), t AS (SELECT DISTINCT Employee_ID, Termination_Date FROM separations),
seen AS (
  SELECT t.Employee_ID, t.Termination_Date, MAX(l.Snapshot_Date) AS seen
  FROM t JOIN l ON l.Employee_ID = t.Employee_ID AND l.Snapshot_Date <= t.Termination_Date GROUP BY 1, 2
), leavers AS (
  SELECT l.unit, CAST(date_trunc('month', s.Termination_Date) AS DATE) AS month, COUNT(DISTINCT s.Employee_ID) AS leavers
  FROM seen s JOIN l ON l.Employee_ID = s.Employee_ID AND l.Snapshot_Date = s.seen GROUP BY 1, 2
)
SELECT p.unit, p.month, p.employees, COALESCE(x.leavers, 0) AS leavers,
       CASE WHEN p.employees = 0 THEN NULL ELSE COALESCE(x.leavers, 0) / p.employees END AS attrition_rate
FROM present p LEFT JOIN leavers x ON p.unit IS NOT DISTINCT FROM x.unit AND p.month = x.month
