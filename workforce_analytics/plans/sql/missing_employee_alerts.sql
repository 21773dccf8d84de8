-- Runs of months without an employee who was there before and has no separation by then (DuckDB).
WITH present AS (
  SELECT DISTINCT Employee_ID, CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month
  FROM fact_workforce_snapshot
  WHERE Employee_ID IS NOT NULL AND Employee_ID <> 99999999 AND Snapshot_Date IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM present
), absent AS (
  SELECT first.Employee_ID, months.month,
    (SELECT max(p.month) FROM present p WHERE p.Employee_ID = first.Employee_ID AND p.month < months.month) AS seen
  FROM (SELECT Employee_ID, min(month) AS month FROM present GROUP BY 1) first
  JOIN months ON months.month > first.month
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.Employee_ID = first.Employee_ID AND p.month = months.month)
), gaps AS (
  SELECT Employee_ID, min(month) AS missing_from, CAST(count(*) AS INT) AS months_missing, max(month) AS last_missing
  FROM absent GROUP BY Employee_ID, seen
)
SELECT Employee_ID, missing_from, months_missing,
  (SELECT min(p.month) FROM present p WHERE p.Employee_ID = gaps.Employee_ID AND p.month > last_missing) AS returned
FROM gaps
WHERE NOT EXISTS (
  SELECT 1 FROM separations s WHERE s.Employee_ID = gaps.Employee_ID AND s.Termination_Date <= last_day(missing_from)
)
