-- Mean pay of women and men per grade on current snapshots (DuckDB).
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
g AS (
  SELECT GS, COUNT(*) FILTER (WHERE gender = 'F') AS female_count, COUNT(*) FILTER (WHERE gender = 'M') AS male_count,
         AVG(CAST(Wage AS DOUBLE)) FILTER (WHERE gender = 'F') AS female_mean_pay,
         AVG(CAST(Wage AS DOUBLE)) FILTER (WHERE gender = 'M') AS male_mean_pay
  FROM j WHERE GS IS NOT NULL AND Wage IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN male_mean_pay IS NULL OR female_mean_pay IS NULL OR male_mean_pay = 0 THEN NULL
               ELSE CAST(round(CAST(CAST((male_mean_pay - female_mean_pay) / male_mean_pay * 100e0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS gap_pct
FROM g
