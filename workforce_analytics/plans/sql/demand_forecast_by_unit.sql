-- Monthly headcount forecast within each business unit (DuckDB).
WITH m AS (
  SELECT HR_Sector, CAST(date_trunc('month', Snapshot_Date) AS TIMESTAMP) AS forecast_month,
         SUM(CAST(FTE_Factor AS DOUBLE)) AS actual_headcount
  FROM fact_workforce_snapshot GROUP BY 1, 2
), w AS (
  SELECT *, AVG(actual_headcount) OVER (PARTITION BY HR_Sector ORDER BY forecast_month NULLS FIRST
                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 1.01e0 AS f
  FROM m
)
SELECT HR_Sector, forecast_month, actual_headcount,
       CAST(round(CAST(CAST(f AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS forecast_headcount
FROM w
