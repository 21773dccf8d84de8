-- The curated workforce fact: the 360 days before 2026-12-31 (DuckDB).
SELECT Snapshot_Date, Employee_ID, Attr_tenure, Attr_change_in_inflation, Attr_prmtn, Attr_rating_high, Attr_mgr_change, Attr_ltral,
       HC_Total_Days_On_Leave, Attr_OV_Engagement, Location_Description, Employee_Function, Potential,
       Eligibility_for_Scorecard_Flag, Attr_OV_Talent_Development, Position_Title, FTE_Factor, Attr_OV_Inclusion, Wage, GS,
       HR_Sector, Job_Code
FROM fact_workforce_snapshot WHERE Snapshot_Date >= DATE '2026-12-31' - INTERVAL 360 DAY
