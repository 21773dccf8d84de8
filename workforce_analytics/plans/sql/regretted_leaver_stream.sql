-- Monthly separations and regretted voluntary separations, double entries counted once (DuckDB).
WITH s AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Termination_Date ORDER BY Record_Created DESC, Separation_ID DESC) AS rn
    FROM separations) WHERE rn = 1
)
SELECT CAST(date_trunc('month', Termination_Date) AS DATE) AS month, COUNT(*) AS separations,
       COUNT(*) FILTER (WHERE Termination_Reason = 'Voluntary' AND Regretted_Flag) AS regretted_voluntary
FROM s GROUP BY 1
