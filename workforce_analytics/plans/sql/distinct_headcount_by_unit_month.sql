-- Distinct employees, open-position rows and FTE per normalised unit and month (DuckDB).
WITH d AS (
  SELECT *, lower(trim(HR_Sector)) AS unit, CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month
  FROM fact_workforce_snapshot WHERE Snapshot_Date IS NOT NULL
), latest AS (
  SELECT unit, month, FTE_Factor FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY unit, Employee_ID, Snapshot_Date
                                 ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM d WHERE Employee_ID IS NOT NULL AND Employee_ID <> 99999999
  ) WHERE rn = 1
), g AS (SELECT DISTINCT unit, month FROM d)
SELECT g.unit, g.month,
       (SELECT COUNT(DISTINCT Employee_ID) FROM d WHERE d.unit IS NOT DISTINCT FROM g.unit AND d.month = g.month
          AND Employee_ID <> 99999999) AS employees,
       (SELECT COUNT(*) FROM d WHERE d.unit IS NOT DISTINCT FROM g.unit AND d.month = g.month
          AND Employee_ID = 99999999) AS open_positions,
       COALESCE((SELECT SUM(FTE_Factor) FROM latest l WHERE l.unit IS NOT DISTINCT FROM g.unit AND l.month = g.month), 0e0) AS fte
FROM g
