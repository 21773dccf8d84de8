-- Observed 60-day leave rate per attrition bucket on latest-loaded rows dated up to 2026-10-31 (DuckDB).
WITH l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1
), s AS (
  SELECT *, CAST(round(CAST(CAST(CASE WHEN isnan((COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0)) OR (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) >= 100 THEN 100e0 WHEN (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) <= 0 THEN 0e0 ELSE (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_60_days,
         CASE WHEN EXISTS (SELECT 1 FROM separations x WHERE x.Employee_ID = l.Employee_ID
                           AND x.Termination_Date > l.Snapshot_Date AND x.Termination_Date <= l.Snapshot_Date + INTERVAL 60 DAY)
              THEN 1 ELSE 0 END AS left_60d
  FROM l WHERE Snapshot_Date <= DATE '2026-10-31'
)
SELECT CASE WHEN risk_60_days >= 75 THEN 'High' WHEN risk_60_days >= 40 THEN 'Medium' ELSE 'Low' END AS attrition_risk_bucket,
       COUNT(*) AS rows, SUM(left_60d) AS leavers, SUM(left_60d) / COUNT(*) AS leave_rate, AVG(risk_60_days) AS mean_risk_60
FROM s GROUP BY 1
