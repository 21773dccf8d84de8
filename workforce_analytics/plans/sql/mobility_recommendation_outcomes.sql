-- Share of mobility recommendations followed by a role change within 365 days (DuckDB).
WITH l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1 AND Position_Title IS NOT NULL
), r AS (
  SELECT Employee_ID, Snapshot_Date, Position_Title,
         CASE WHEN CAST(Attr_rating_high AS DOUBLE) >= 4.5 AND CAST(Attr_tenure AS DOUBLE) >= 2 THEN 'Senior'
              WHEN CAST(Attr_rating_high AS DOUBLE) >= 3.5 AND CAST(Attr_tenure AS DOUBLE) >= 1 THEN 'Lead'
              ELSE 'none' END AS recommendation
  FROM l
), m AS (
  SELECT r.*,
         (SELECT MIN(x.Snapshot_Date) FROM r x WHERE x.Employee_ID = r.Employee_ID AND x.Snapshot_Date > r.Snapshot_Date
            AND x.Position_Title <> r.Position_Title
            AND NOT EXISTS (SELECT 1 FROM r y WHERE y.Employee_ID = r.Employee_ID AND y.Snapshot_Date > r.Snapshot_Date
                            AND y.Snapshot_Date < x.Snapshot_Date AND y.Position_Title <> r.Position_Title)) AS first_other
  FROM r
), lab AS (
  SELECT recommendation,
         CASE WHEN first_other IS NOT NULL AND first_other <= Snapshot_Date + INTERVAL 365 DAY THEN 1 ELSE 0 END AS moved
  FROM m WHERE Snapshot_Date <= (SELECT MAX(Snapshot_Date) FROM fact_workforce_snapshot) - INTERVAL 365 DAY
)
SELECT recommendation, COUNT(*) AS rows, SUM(moved) AS moved, AVG(moved) AS move_rate FROM lab GROUP BY 1
