-- Distinct employees, open-position rows and FTE per job family and month (DuckDB).
WITH d AS (
  SELECT w.*, j.Job_Family AS job_family, CAST(date_trunc('month', w.Snapshot_Date) AS DATE) AS month
  FROM fact_workforce_snapshot w LEFT JOIN dim_job j ON w.Job_Code = j.ID WHERE w.Snapshot_Date IS NOT NULL
), latest AS (
  SELECT job_family, month, FTE_Factor FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_family, Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM d WHERE Employee_ID IS NOT NULL AND Employee_ID <> 99999999
  ) WHERE rn = 1
), g AS (SELECT DISTINCT job_family, month FROM d)
SELECT g.job_family, g.month,
       (SELECT COUNT(DISTINCT Employee_ID) FROM d WHERE d.job_family IS NOT DISTINCT FROM g.job_family AND d.month = g.month
          AND Employee_ID <> 99999999) AS employees,
       (SELECT COUNT(*) FROM d WHERE d.job_family IS NOT DISTINCT FROM g.job_family AND d.month = g.month
          AND Employee_ID = 99999999) AS open_positions,
       COALESCE((SELECT SUM(FTE_Factor) FROM latest l WHERE l.job_family IS NOT DISTINCT FROM g.job_family AND l.month = g.month), 0e0) AS fte
FROM g
