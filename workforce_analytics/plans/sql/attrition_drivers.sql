-- Largest positive weighted feature of each row's attrition score (DuckDB).
WITH c AS (
  SELECT Record_ID, Employee_ID,
         COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 AS c0,
         COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 AS c1,
         COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 AS c2,
         COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 AS c3,
         COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 AS c4,
         COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 AS c5,
         COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 AS c6,
         COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0 AS c7
  FROM fact_workforce_snapshot
), m AS (SELECT *, greatest(CASE WHEN c0 > 0 THEN c0 END, CASE WHEN c1 > 0 THEN c1 END, CASE WHEN c2 > 0 THEN c2 END, CASE WHEN c3 > 0 THEN c3 END, CASE WHEN c4 > 0 THEN c4 END, CASE WHEN c5 > 0 THEN c5 END, CASE WHEN c6 > 0 THEN c6 END, CASE WHEN c7 > 0 THEN c7 END) AS m FROM c)
SELECT Record_ID, Employee_ID, c0 + c1 + c2 + c3 + c4 + c5 + c6 + c7 AS raw_score,
       CASE WHEN m IS NULL THEN NULL
              WHEN c0 = m THEN 'Attr_tenure'
              WHEN c1 = m THEN 'Attr_change_in_inflation'
              WHEN c2 = m THEN 'Attr_prmtn'
              WHEN c3 = m THEN 'Attr_rating_high'
              WHEN c4 = m THEN 'Attr_mgr_change'
              WHEN c5 = m THEN 'Attr_ltral'
              WHEN c6 = m THEN 'HC_Total_Days_On_Leave'
              WHEN c7 = m THEN 'Attr_OV_Engagement'
       END AS top_driver,
       m AS top_contribution
FROM m
