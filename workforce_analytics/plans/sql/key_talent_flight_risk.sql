-- Flight risk of current top performers and critical-role holders (DuckDB).
WITH c AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1),
s AS (SELECT *, CAST(round(CAST(CAST(COALESCE(TRY_CAST(Potential AS DOUBLE), 0e0) * 25e0 + COALESCE(CAST(Eligibility_for_Scorecard_Flag AS DOUBLE), 0e0) * 25e0 + COALESCE(CAST(Attr_OV_Talent_Development AS DOUBLE), 0e0) * 20e0 + (100e0 - COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 50e0)) * 0.3e0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS flight_risk_score FROM c
      WHERE COALESCE(TRY_CAST(Potential AS DOUBLE), 0e0) = 1 OR COALESCE(CAST(Eligibility_for_Scorecard_Flag AS DOUBLE), 0e0) = 1)
SELECT Employee_ID, Snapshot_Date, HR_Sector, flight_risk_score,
       CASE WHEN flight_risk_score >= 70 THEN 'High' WHEN flight_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS flight_risk_band
FROM s
