-- Attrition risk of each employee on their current snapshot (DuckDB).
WITH c AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1
), r AS (SELECT *, COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0 + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0 + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0 + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0 AS raw FROM c), s AS (
  SELECT Employee_ID, Snapshot_Date, HR_Sector, CAST(round(CAST(CAST(CASE WHEN isnan((raw * 0.9e0)) OR (raw * 0.9e0) >= 100 THEN 100e0 WHEN (raw * 0.9e0) <= 0 THEN 0e0 ELSE (raw * 0.9e0) END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_30_days, CAST(round(CAST(CAST(CASE WHEN isnan(raw) OR raw >= 100 THEN 100e0 WHEN raw <= 0 THEN 0e0 ELSE raw END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_60_days,
         CAST(round(CAST(CAST(CASE WHEN isnan((raw * 1.1e0)) OR (raw * 1.1e0) >= 100 THEN 100e0 WHEN (raw * 1.1e0) <= 0 THEN 0e0 ELSE (raw * 1.1e0) END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_90_days FROM r
)
SELECT *, CASE WHEN risk_60_days >= 75 THEN 'High' WHEN risk_60_days >= 40 THEN 'Medium' ELSE 'Low' END AS attrition_risk_bucket FROM s
