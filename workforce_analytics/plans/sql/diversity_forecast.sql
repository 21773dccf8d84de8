-- Monthly mean diversity ratio and its trailing three-month forecast (DuckDB).
WITH m AS (
  SELECT CAST(date_trunc('month', Snapshot_Date) AS TIMESTAMP) AS forecast_month,
         AVG(CAST(Attr_OV_Inclusion AS DOUBLE)) AS actual_diversity_ratio
  FROM fact_workforce_snapshot GROUP BY 1
), w AS (
  SELECT *, AVG(actual_diversity_ratio) OVER (ORDER BY forecast_month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 1.01e0 AS f
  FROM m
)
SELECT forecast_month, actual_diversity_ratio,
       CAST(round(CAST(CAST(f AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS forecast_diversity_ratio
FROM w
