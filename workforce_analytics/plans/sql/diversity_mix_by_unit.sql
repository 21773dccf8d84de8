-- Gender and ethnicity composition of each unit on current snapshots (DuckDB).
WITH c AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1),
e AS (
  SELECT Employee_ID,
         CASE WHEN Gender IS NULL THEN NULL WHEN lower(trim(Gender)) IN ('f', 'female') THEN 'F'
              WHEN lower(trim(Gender)) IN ('m', 'male') THEN 'M' ELSE 'X' END AS gender, Ethnicity AS ethnicity
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Email_Address DESC NULLS LAST) AS rn
        FROM dim_employee) WHERE rn = 1
), j AS (SELECT c.*, e.gender, e.ethnicity FROM c LEFT JOIN e ON c.Employee_ID = e.Employee_ID),
g AS (SELECT lower(trim(HR_Sector)) AS unit, gender, ethnicity, COUNT(*) AS employees FROM j GROUP BY 1, 2, 3)
SELECT unit, gender, ethnicity, employees, employees / SUM(employees) OVER (PARTITION BY unit) AS share FROM g
