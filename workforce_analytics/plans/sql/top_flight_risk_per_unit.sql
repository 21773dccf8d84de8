-- Ten current employees most at risk of leaving per unit (DuckDB).
WITH c AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1),
s AS (SELECT HR_Sector, Employee_ID, CAST(round(CAST(CAST(COALESCE(TRY_CAST(Potential AS DOUBLE), 0e0) * 25e0 + COALESCE(CAST(Eligibility_for_Scorecard_Flag AS DOUBLE), 0e0) * 25e0 + COALESCE(CAST(Attr_OV_Talent_Development AS DOUBLE), 0e0) * 20e0 + (100e0 - COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 50e0)) * 0.3e0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS flight_risk_score FROM c),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY HR_Sector ORDER BY flight_risk_score DESC, Employee_ID ASC) AS INTEGER) AS rank FROM s)
SELECT HR_Sector, rank, Employee_ID, flight_risk_score FROM r WHERE rank <= 10
