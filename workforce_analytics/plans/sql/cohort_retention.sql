-- Share of each entry cohort present 1 to 12 months later (DuckDB).
WITH p AS (
  SELECT DISTINCT Employee_ID AS e, CAST(date_trunc('month', Snapshot_Date) AS DATE) AS m
  FROM fact_workforce_snapshot WHERE Employee_ID IS NOT NULL AND Employee_ID <> 99999999 AND Snapshot_Date IS NOT NULL
), bounds AS (
  SELECT MIN(CAST(date_trunc('month', Snapshot_Date) AS DATE)) AS lo, MAX(CAST(date_trunc('month', Snapshot_Date) AS DATE)) AS hi
  FROM fact_workforce_snapshot WHERE Snapshot_Date IS NOT NULL
), c AS (
  SELECT e, MIN(m) AS cohort_month FROM p GROUP BY e HAVING MIN(m) > (SELECT lo FROM bounds)
), sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
k AS (SELECT * FROM range(1, 13) t(months_after)),
grid AS (
  SELECT s.cohort_month, CAST(k.months_after AS INTEGER) AS months_after, s.cohort_size FROM sizes s, k
  WHERE s.cohort_month + to_months(CAST(k.months_after AS INTEGER)) <= (SELECT hi FROM bounds)
)
SELECT g.cohort_month, g.months_after, g.cohort_size,
       (SELECT COUNT(*) FROM c JOIN p ON c.e = p.e WHERE c.cohort_month = g.cohort_month
          AND p.m = g.cohort_month + to_months(g.months_after)) AS retained,
       (SELECT COUNT(*) FROM c JOIN p ON c.e = p.e WHERE c.cohort_month = g.cohort_month
          AND p.m = g.cohort_month + to_months(g.months_after)) / g.cohort_size AS retention
FROM grid g
