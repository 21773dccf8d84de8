-- Rows whose attrition bucket rose since the employee's previous snapshot (DuckDB).
WITH l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID, Snapshot_Date ORDER BY Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1
), s AS (SELECT Employee_ID, Snapshot_Date, CAST(round(CAST(CAST(CASE WHEN isnan((COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0)) OR (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) >= 100 THEN 100e0 WHEN (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) <= 0 THEN 0e0 ELSE (COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0) END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_60_days FROM l),
b AS (
  SELECT *, CASE WHEN risk_60_days >= 75 THEN 'High' WHEN risk_60_days >= 40 THEN 'Medium' ELSE 'Low' END AS attrition_risk_bucket FROM s
), p AS (
  SELECT *, LAG(Snapshot_Date) OVER w AS previous_date, LAG(attrition_risk_bucket) OVER w AS previous_bucket
  FROM b WINDOW w AS (PARTITION BY Employee_ID ORDER BY Snapshot_Date)
)
SELECT Employee_ID, Snapshot_Date, previous_date, previous_bucket, attrition_risk_bucket, risk_60_days FROM p
WHERE (CASE attrition_risk_bucket WHEN 'High' THEN 2 WHEN 'Medium' THEN 1 ELSE 0 END)
    > (CASE previous_bucket WHEN 'High' THEN 2 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 0 ELSE 99 END)
