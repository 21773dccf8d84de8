-- Separations per month and reason, double entries counted once (DuckDB).
WITH s AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Termination_Date ORDER BY Record_Created DESC, Separation_ID DESC) AS rn
    FROM separations) WHERE rn = 1
)
SELECT CAST(date_trunc('month', Termination_Date) AS DATE) AS month, Termination_Reason AS reason,
       COUNT(*) AS separations, COUNT(DISTINCT Employee_ID) AS employees,
       COUNT(*) FILTER (WHERE Regretted_Flag) AS regretted
FROM s GROUP BY 1, 2
