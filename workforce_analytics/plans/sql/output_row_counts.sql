-- Rows in each written result table after a daily run (DuckDB).
SELECT * FROM (VALUES
  ('attrition', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('demand_forecast', (SELECT COUNT(DISTINCT date_trunc('month', Snapshot_Date)) + MAX(CASE WHEN Snapshot_Date IS NULL THEN 1 ELSE 0 END) FROM fact_workforce_snapshot)),
  ('flight_risk', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('internal_mobility', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('dei_forecast', (SELECT COUNT(DISTINCT date_trunc('month', Snapshot_Date)) + MAX(CASE WHEN Snapshot_Date IS NULL THEN 1 ELSE 0 END) FROM fact_workforce_snapshot)),
  ('comp_anomaly', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('workforce_health', (SELECT COUNT(DISTINCT HR_Sector) + MAX(CASE WHEN HR_Sector IS NULL THEN 1 ELSE 0 END) FROM fact_workforce_snapshot))
) AS t(model, rows)
