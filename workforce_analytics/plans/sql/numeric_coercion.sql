-- The workforce fact with measure and flag columns as doubles (DuckDB).
SELECT Record_ID, Snapshot_Date, Employee_ID, Attr_tenure, Attr_change_in_inflation, CAST(Attr_prmtn AS DOUBLE) AS Attr_prmtn,
       Attr_rating_high, CAST(Attr_mgr_change AS DOUBLE) AS Attr_mgr_change, CAST(Attr_ltral AS DOUBLE) AS Attr_ltral,
       HC_Total_Days_On_Leave, Attr_OV_Engagement, Location_Description, Employee_Function, TRY_CAST(Potential AS DOUBLE) AS Potential,
       CAST(Eligibility_for_Scorecard_Flag AS DOUBLE) AS Eligibility_for_Scorecard_Flag,
       CAST(Attr_OV_Talent_Development AS DOUBLE) AS Attr_OV_Talent_Development, Position_Title, FTE_Factor, Attr_OV_Inclusion,
       CAST(Wage AS DOUBLE) AS Wage, GS, HR_Sector, Job_Code, Load_Timestamp
FROM fact_workforce_snapshot
