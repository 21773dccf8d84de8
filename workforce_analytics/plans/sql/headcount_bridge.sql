-- Joiners, leavers and transfers between each month's headcount per unit and the next (DuckDB).
WITH f AS (
  SELECT Employee_ID AS e, date_trunc('month', Snapshot_Date)::DATE AS m, Snapshot_Date AS d, Load_Timestamp AS l, Record_ID AS r,
         lower(trim(HR_Sector)) AS u
  FROM fact_workforce_snapshot WHERE Employee_ID <> 99999999 AND Snapshot_Date IS NOT NULL
), present AS (SELECT DISTINCT e, m FROM f),
placed AS (
  SELECT p.e, p.m, (SELECT arg_max(f.u, (f.d, f.l, f.r)) FROM f WHERE f.e = p.e AND f.m <= p.m AND f.u IS NOT NULL) AS u FROM present p
), gone AS (SELECT Employee_ID AS e, min(Termination_Date) AS t FROM separations GROUP BY 1),
pairs AS (
  SELECT coalesce(now.m, (old.m + INTERVAL 1 MONTH)::DATE) AS month, old.e IS NOT NULL AS was, old.u AS u0, now.e IS NOT NULL AS here, now.u AS u1,
         coalesce(g.t <= last_day(coalesce(now.m, (old.m + INTERVAL 1 MONTH)::DATE)), FALSE) AS recorded
  FROM placed old FULL JOIN placed now ON old.e = now.e AND (old.m + INTERVAL 1 MONTH)::DATE = now.m
  LEFT JOIN gone g ON g.e = coalesce(old.e, now.e)
), sides AS (
  SELECT u0 AS unit, month, 1 AS opening, 0 AS joined, 0 AS moved_in, (here AND u0 IS DISTINCT FROM u1)::INT AS moved_out,
         (NOT here)::INT AS leavers, (NOT here AND NOT recorded)::INT AS unrecorded, 0 AS closing FROM pairs WHERE was
  UNION ALL
  SELECT u1, month, 0, (NOT was)::INT, (was AND u0 IS DISTINCT FROM u1)::INT, 0, 0, 0, 1 FROM pairs WHERE here
)
SELECT unit, month, sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined, sum(moved_in)::BIGINT AS moved_in,
       sum(moved_out)::BIGINT AS moved_out, sum(leavers)::BIGINT AS leavers, sum(unrecorded)::BIGINT AS unrecorded_leavers,
       sum(closing)::BIGINT AS closing
FROM sides WHERE month > (SELECT min(m) FROM present) AND month <= (SELECT max(m) FROM present) GROUP BY 1, 2
