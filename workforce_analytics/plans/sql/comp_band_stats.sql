-- Pay statistics per pay band (DuckDB).
SELECT GS, COUNT(*) AS rows, COUNT(Wage) AS paid_rows, AVG(CAST(Wage AS DOUBLE)) AS mean_pay,
       CASE WHEN MIN(Wage) = MAX(Wage) THEN 0e0 ELSE STDDEV_POP(CAST(Wage AS DOUBLE)) END AS std_pay,
       MIN(CAST(Wage AS DOUBLE)) AS min_pay, MAX(CAST(Wage AS DOUBLE)) AS max_pay
FROM fact_workforce_snapshot GROUP BY GS
