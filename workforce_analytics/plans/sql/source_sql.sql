-- The run source when the profile carries the star-schema query (DuckDB).
SELECT
  w.Employee_ID AS employee_id, w.Snapshot_Date AS snapshot_date,
  TRY_CAST(w.Attr_tenure AS DOUBLE) AS tenure_months, TRY_CAST(w.Attr_change_in_inflation AS DOUBLE) AS salary_change_pct,
  TRY_CAST(w.Attr_prmtn AS DOUBLE) AS promotion_count_12m, TRY_CAST(w.Attr_rating_high AS DOUBLE) AS performance_rating,
  TRY_CAST(w.Attr_mgr_change AS DOUBLE) AS manager_changes_12m, TRY_CAST(w.Attr_ltral AS DOUBLE) AS internal_moves_12m,
  TRY_CAST(w.HC_Total_Days_On_Leave AS DOUBLE) AS absence_days_90d, TRY_CAST(w.Attr_OV_Engagement AS DOUBLE) AS engagement_score,
  w.Location_Description AS location, COALESCE(j.Job_Family, w.Employee_Function) AS job_family,
  TRY_CAST(w.Potential AS DOUBLE) AS top_performer_flag, TRY_CAST(w.Eligibility_for_Scorecard_Flag AS DOUBLE) AS critical_role_flag,
  TRY_CAST(w.Attr_OV_Talent_Development AS DOUBLE) AS leadership_pipeline_flag, w.Position_Title AS current_role,
  TRY_CAST(w.FTE_Factor AS DOUBLE) AS headcount, TRY_CAST(w.Attr_OV_Inclusion AS DOUBLE) AS diversity_ratio,
  TRY_CAST(COALESCE(c.Base_Pay_Amount, w.Wage) AS DOUBLE) AS compensation_amount,
  COALESCE(c.Supervisory_Current_Position_Pay_Grade, w.GS) AS pay_band, w.HR_Sector AS business_unit,
  TRY_CAST(w.Attr_prmtn AS DOUBLE) AS hiring_velocity_score
FROM fact_workforce_snapshot w
LEFT JOIN fact_compensation_snapshot c ON w.Employee_ID = c.Employee_ID AND w.Snapshot_Date = c.Snapshot_Date
LEFT JOIN dim_employee e ON w.Employee_ID = e.Employee_ID
LEFT JOIN dim_job j ON w.Job_Code = j.ID
