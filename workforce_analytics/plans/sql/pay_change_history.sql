-- Base pay per compensation date and change from the previous date (DuckDB).
WITH p AS (
  SELECT Employee_ID, Snapshot_Date, MAX(CAST(Base_Pay_Amount AS DOUBLE)) AS base_pay
  FROM fact_compensation_snapshot GROUP BY 1, 2
), l AS (
  SELECT *, LAG(base_pay) OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date) AS previous_pay FROM p
)
SELECT Employee_ID, Snapshot_Date, base_pay, previous_pay,
       CASE WHEN previous_pay IS NULL OR base_pay IS NULL OR previous_pay = 0 THEN NULL
            ELSE CAST(round(CAST(CAST((base_pay - previous_pay) / previous_pay * 100e0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS change_pct
FROM l
