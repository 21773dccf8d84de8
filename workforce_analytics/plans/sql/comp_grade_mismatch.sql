-- Employee-dates whose workforce and compensation pay grades differ (DuckDB).
SELECT w.Employee_ID, w.Snapshot_Date, w.GS AS workforce_grade, c.Supervisory_Current_Position_Pay_Grade AS comp_grade, COUNT(*) AS pairs
FROM fact_workforce_snapshot w JOIN fact_compensation_snapshot c
  ON w.Employee_ID = c.Employee_ID AND w.Snapshot_Date = c.Snapshot_Date
WHERE w.GS IS NOT NULL AND c.Supervisory_Current_Position_Pay_Grade IS NOT NULL
  AND lower(trim(w.GS)) <> lower(trim(c.Supervisory_Current_Position_Pay_Grade))
GROUP BY 1, 2, 3, 4
