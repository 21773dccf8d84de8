-- Monthly mean engagement per normalised unit with a trailing three-row mean (DuckDB).
WITH l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1
), g AS (
  SELECT lower(trim(HR_Sector)) AS unit, CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month, COUNT(*) AS rows,
         AVG(CAST(Attr_OV_Engagement AS DOUBLE)) AS mean_engagement
  FROM l GROUP BY 1, 2
)
SELECT unit, month, rows, mean_engagement,
       AVG(mean_engagement) OVER (PARTITION BY unit ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3
FROM g
