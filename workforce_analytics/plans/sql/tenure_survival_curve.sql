-- Kaplan-Meier retention per normalised unit (DuckDB).
WITH r AS (
  SELECT * FROM fact_workforce_snapshot WHERE Employee_ID IS NOT NULL AND Employee_ID <> 99999999 AND Snapshot_Date IS NOT NULL
), f AS (
  SELECT Employee_ID, Snapshot_Date AS start, lower(trim(HR_Sector)) AS unit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date, Load_Timestamp DESC, Record_ID DESC) AS rn FROM r
  ) WHERE rn = 1
), last AS (SELECT Employee_ID, MAX(Snapshot_Date) AS last_seen FROM r GROUP BY 1),
ended AS (
  SELECT f.Employee_ID, MIN(s.Termination_Date) AS ended FROM f JOIN separations s
    ON s.Employee_ID = f.Employee_ID AND s.Termination_Date >= f.start GROUP BY 1
), lives AS (
  SELECT f.unit, CAST(COALESCE(e.ended, l.last_seen) - f.start AS INTEGER) AS days, CASE WHEN e.ended IS NULL THEN 0 ELSE 1 END AS event
  FROM f JOIN last l ON f.Employee_ID = l.Employee_ID LEFT JOIN ended e ON f.Employee_ID = e.Employee_ID
), t AS (
  SELECT unit, days, COUNT(*) AS n, SUM(event) AS events FROM lives GROUP BY 1, 2
), a AS (
  SELECT *, SUM(n) OVER (PARTITION BY unit ORDER BY days DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM t
), e AS (SELECT * FROM a WHERE events > 0)
SELECT unit, days, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       CASE WHEN SUM(CASE WHEN events = at_risk THEN 1 ELSE 0 END) OVER w > 0 THEN 0e0
            ELSE exp(SUM(ln(1 - events / at_risk)) OVER w) END AS survival
FROM e WINDOW w AS (PARTITION BY unit ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
