-- Latest row of every employee id (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID
                               ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
  FROM fact_workforce_snapshot WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL
) WHERE rn = 1
