-- Rows and people erased per table when everyone gone before the end of 2024 is erased (DuckDB).
WITH expired AS (
  SELECT Employee_ID FROM separations WHERE Employee_ID <> 99999999 GROUP BY 1 HAVING max(Termination_Date) < DATE '2024-12-31'
  EXCEPT SELECT Employee_ID FROM fact_workforce_snapshot WHERE Snapshot_Date >= DATE '2024-12-31'
), people AS (
  SELECT 'fact_workforce_snapshot' AS table_name, Employee_ID FROM fact_workforce_snapshot
  UNION ALL SELECT 'fact_compensation_snapshot', Employee_ID FROM fact_compensation_snapshot
  UNION ALL SELECT 'dim_employee', Employee_ID FROM dim_employee
  UNION ALL SELECT 'separations', Employee_ID FROM separations
)
SELECT p.table_name, count(*) AS rows_before, count(e.Employee_ID) AS rows_erased, count(*) - count(e.Employee_ID) AS rows_after,
       count(DISTINCT e.Employee_ID) AS employees_erased
FROM people p LEFT JOIN expired e ON p.Employee_ID = e.Employee_ID GROUP BY 1
