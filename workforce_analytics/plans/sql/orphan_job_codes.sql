-- Job codes unknown to the job dimension (DuckDB).
SELECT Job_Code, COUNT(*) AS rows, COUNT(DISTINCT Employee_ID) AS employees
FROM fact_workforce_snapshot w
WHERE Job_Code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_job j WHERE j.ID = w.Job_Code)
GROUP BY 1
