-- Missing values per column of the workforce fact (DuckDB).
SELECT 'Record_ID' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Record_ID IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Record_ID IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Snapshot_Date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Snapshot_Date IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Snapshot_Date IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Employee_ID' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Employee_ID IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Employee_ID IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_tenure' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_tenure IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(Attr_tenure)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_tenure IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_change_in_inflation' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_change_in_inflation IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(Attr_change_in_inflation)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_change_in_inflation IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_prmtn' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_prmtn IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_prmtn IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_rating_high' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_rating_high IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(Attr_rating_high)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_rating_high IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_mgr_change' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_mgr_change IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_mgr_change IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_ltral' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_ltral IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_ltral IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'HC_Total_Days_On_Leave' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE HC_Total_Days_On_Leave IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(HC_Total_Days_On_Leave)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE HC_Total_Days_On_Leave IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_OV_Engagement' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_OV_Engagement IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(Attr_OV_Engagement)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_OV_Engagement IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Location_Description' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Location_Description IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Location_Description IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Employee_Function' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Employee_Function IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Employee_Function IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Potential' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Potential IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Potential IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Eligibility_for_Scorecard_Flag' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Eligibility_for_Scorecard_Flag IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Eligibility_for_Scorecard_Flag IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_OV_Talent_Development' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_OV_Talent_Development IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_OV_Talent_Development IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Position_Title' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Position_Title IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Position_Title IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'FTE_Factor' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE FTE_Factor IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(FTE_Factor)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE FTE_Factor IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Attr_OV_Inclusion' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Attr_OV_Inclusion IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE isnan(Attr_OV_Inclusion)) AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Attr_OV_Inclusion IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Wage' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Wage IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Wage IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'GS' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE GS IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE GS IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'HR_Sector' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE HR_Sector IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE HR_Sector IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Job_Code' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Job_Code IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Job_Code IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
UNION ALL
SELECT 'Load_Timestamp' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE Load_Timestamp IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, COUNT(*) FILTER (WHERE Load_Timestamp IS NULL) / COUNT(*) AS null_fraction FROM fact_workforce_snapshot
