-- Next-role recommendation per snapshot row (DuckDB). A NULL or NaN sum gives confidence 1.
WITH s AS (
  SELECT Employee_ID, Position_Title, CAST(Attr_tenure AS DOUBLE) AS t, CAST(Attr_rating_high AS DOUBLE) AS p
  FROM fact_workforce_snapshot
), c AS (
  SELECT *, (p / 5e0) * 0.7e0 + (t / 10e0) * 0.3e0 AS conf FROM s
)
SELECT Employee_ID, Position_Title, t AS Attr_tenure, p AS Attr_rating_high,
       CASE WHEN p >= 4.5 AND t >= 2 THEN Position_Title || ' - Senior'
            WHEN p >= 3.5 AND t >= 1 THEN Position_Title || ' - Lead'
            ELSE Position_Title END AS recommended_role,
       CASE WHEN conf IS NULL OR isnan(conf) OR conf >= 1 THEN 1e0
            ELSE CAST(round(CAST(CAST(conf AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS mobility_confidence
FROM c
