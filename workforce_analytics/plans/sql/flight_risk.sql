-- Flight risk per snapshot row (DuckDB).
WITH s AS (
  SELECT Employee_ID, Potential, Eligibility_for_Scorecard_Flag, Attr_OV_Talent_Development, Attr_OV_Engagement,
         COALESCE(TRY_CAST(Potential AS DOUBLE), 0e0) * 25e0
         + COALESCE(CAST(Eligibility_for_Scorecard_Flag AS DOUBLE), 0e0) * 25e0
         + COALESCE(CAST(Attr_OV_Talent_Development AS DOUBLE), 0e0) * 20e0
         + (100e0 - COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 50e0)) * 0.3e0 AS raw
  FROM fact_workforce_snapshot
), r AS (
  SELECT *, CAST(round(CAST(CAST(raw AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS flight_risk_score FROM s
)
SELECT Employee_ID, Potential, Eligibility_for_Scorecard_Flag, Attr_OV_Talent_Development, Attr_OV_Engagement,
       flight_risk_score,
       CASE WHEN flight_risk_score >= 70 THEN 'High' WHEN flight_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS flight_risk_band
FROM r
