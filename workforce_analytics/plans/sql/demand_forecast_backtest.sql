-- Each month's headcount forecast against the next month's actual (DuckDB).
WITH m AS (
  SELECT CAST(date_trunc('month', Snapshot_Date) AS TIMESTAMP) AS forecast_month, SUM(CAST(FTE_Factor AS DOUBLE)) AS actual_headcount
  FROM fact_workforce_snapshot GROUP BY 1
), f AS (
  SELECT *, CAST(round(CAST(CAST(AVG(actual_headcount) OVER (ORDER BY forecast_month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 1.01e0
                                 AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS forecast_headcount FROM m
), n AS (
  SELECT forecast_month, forecast_headcount, LEAD(forecast_month) OVER w AS next_month, LEAD(actual_headcount) OVER w AS next_actual
  FROM f WHERE forecast_month IS NOT NULL WINDOW w AS (ORDER BY forecast_month)
)
SELECT forecast_month, forecast_headcount, next_month, next_actual, next_actual - forecast_headcount AS error,
       CASE WHEN next_actual = 0 OR next_actual IS NULL OR forecast_headcount IS NULL THEN NULL
            ELSE CAST(round(CAST(CAST(abs(next_actual - forecast_headcount) / next_actual * 100e0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS abs_pct_error
FROM n WHERE next_month IS NOT NULL
