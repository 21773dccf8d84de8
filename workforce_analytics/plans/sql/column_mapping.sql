-- The workforce fact under the 22 logical column names (DuckDB).
SELECT Employee_ID AS employee_id, Snapshot_Date AS event_date, Attr_tenure AS tenure_months,
       Attr_change_in_inflation AS salary_change_pct, Attr_prmtn AS promotion_count_12m, Attr_rating_high AS performance_rating,
       Attr_mgr_change AS manager_changes_12m, Attr_ltral AS internal_moves_12m, HC_Total_Days_On_Leave AS absence_days_90d,
       Attr_OV_Engagement AS engagement_score, Location_Description AS location, Employee_Function AS job_family,
       Potential AS top_performer_flag, Eligibility_for_Scorecard_Flag AS critical_role_flag,
       Attr_OV_Talent_Development AS leadership_pipeline_flag, Position_Title AS current_role, FTE_Factor AS headcount,
       Attr_OV_Inclusion AS diversity_ratio, Wage AS compensation_amount, GS AS pay_band, HR_Sector AS business_unit,
       Attr_prmtn AS hiring_velocity_score
FROM fact_workforce_snapshot
