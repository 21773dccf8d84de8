-- Rows outside the documented ranges, per rule (DuckDB).
SELECT * FROM (VALUES
  ('rating_range', (SELECT COUNT(*) FROM fact_workforce_snapshot WHERE Attr_rating_high < 0 OR Attr_rating_high > 5 OR isnan(Attr_rating_high))),
  ('engagement_range', (SELECT COUNT(*) FROM fact_workforce_snapshot WHERE Attr_OV_Engagement < 0 OR Attr_OV_Engagement > 100)),
  ('inclusion_range', (SELECT COUNT(*) FROM fact_workforce_snapshot WHERE Attr_OV_Inclusion < 0 OR Attr_OV_Inclusion > 1)),
  ('negative_tenure', (SELECT COUNT(*) FROM fact_workforce_snapshot WHERE Attr_tenure < 0)),
  ('negative_absence', (SELECT COUNT(*) FROM fact_workforce_snapshot WHERE HC_Total_Days_On_Leave < 0)),
  ('negative_wage', (SELECT COUNT(*) FROM fact_workforce_snapshot WHERE Wage < 0))
) AS t(rule, violations)
