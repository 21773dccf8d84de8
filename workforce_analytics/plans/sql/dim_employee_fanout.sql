-- Rows a join on employee alone adds for employees with several dimension rows (DuckDB).
WITH d AS (SELECT Employee_ID, COUNT(*) AS dim_rows FROM dim_employee GROUP BY 1 HAVING COUNT(*) > 1),
f AS (SELECT Employee_ID, COUNT(*) AS fact_rows FROM fact_workforce_snapshot GROUP BY 1)
SELECT d.Employee_ID, d.dim_rows, COALESCE(f.fact_rows, 0) AS fact_rows, COALESCE(f.fact_rows, 0) * (d.dim_rows - 1) AS extra_rows
FROM d LEFT JOIN f ON d.Employee_ID = f.Employee_ID
