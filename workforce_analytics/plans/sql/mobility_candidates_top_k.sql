-- Five strongest step-up candidates per current role (DuckDB).
WITH c AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1),
m AS (
  SELECT Position_Title, Employee_ID, CAST(Attr_rating_high AS DOUBLE) AS p, CAST(Attr_tenure AS DOUBLE) AS t,
         (CAST(Attr_rating_high AS DOUBLE) / 5e0) * 0.7e0 + (CAST(Attr_tenure AS DOUBLE) / 10e0) * 0.3e0 AS conf FROM c
), s AS (
  SELECT Position_Title, Employee_ID, p,
         CASE WHEN p >= 4.5 AND t >= 2 THEN Position_Title || ' - Senior'
              WHEN p >= 3.5 AND t >= 1 THEN Position_Title || ' - Lead' ELSE Position_Title END AS recommended_role,
         CASE WHEN conf IS NULL OR isnan(conf) OR conf >= 1 THEN 1e0
              ELSE CAST(round(CAST(CAST(conf AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS mobility_confidence
  FROM m WHERE Position_Title IS NOT NULL
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Position_Title ORDER BY mobility_confidence DESC, p DESC NULLS LAST, Employee_ID) AS INTEGER) AS rank
  FROM s WHERE recommended_role <> Position_Title
)
SELECT Position_Title, rank, Employee_ID, recommended_role, mobility_confidence FROM r WHERE rank <= 5
