-- Moves between normalised units from consecutive snapshots (DuckDB).
WITH l AS (
  SELECT Employee_ID, Snapshot_Date, lower(trim(HR_Sector)) AS unit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1
), p AS (
  SELECT Employee_ID, unit AS to_unit, LAG(unit) OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date) AS from_unit
  FROM l WHERE unit IS NOT NULL
)
SELECT from_unit, to_unit, COUNT(*) AS transfers, COUNT(DISTINCT Employee_ID) AS employees
FROM p WHERE from_unit IS NOT NULL AND from_unit <> to_unit GROUP BY 1, 2
