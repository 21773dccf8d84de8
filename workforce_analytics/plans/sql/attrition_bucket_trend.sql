-- Scored rows and mean 60-day risk per month and bucket (DuckDB).
WITH s AS (
  SELECT CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month, CAST(round(CAST(CAST(CASE WHEN isnan((COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0)) OR (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) >= 100 THEN 100e0 WHEN (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) <= 0 THEN 0e0 ELSE (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_60_days FROM fact_workforce_snapshot
)
SELECT month, CASE WHEN risk_60_days >= 75 THEN 'High' WHEN risk_60_days >= 40 THEN 'Medium' ELSE 'Low' END AS attrition_risk_bucket,
       COUNT(*) AS rows, AVG(risk_60_days) AS mean_risk_60
FROM s GROUP BY 1, 2
