-- The eight row counts of a daily run (DuckDB).
SELECT metric, CAST(row_count AS DOUBLE) AS row_count FROM (VALUES
  ('source_row_count', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('attrition_row_count', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('demand_forecast_row_count', (SELECT COUNT(DISTINCT date_trunc('month', Snapshot_Date)) + MAX(CASE WHEN Snapshot_Date IS NULL THEN 1 ELSE 0 END) FROM fact_workforce_snapshot)),
  ('flight_risk_row_count', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('internal_mobility_row_count', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('dei_forecast_row_count', (SELECT COUNT(DISTINCT date_trunc('month', Snapshot_Date)) + MAX(CASE WHEN Snapshot_Date IS NULL THEN 1 ELSE 0 END) FROM fact_workforce_snapshot)),
  ('comp_anomaly_row_count', (SELECT COUNT(*) FROM fact_workforce_snapshot)),
  ('workforce_health_row_count', (SELECT COUNT(DISTINCT HR_Sector) + MAX(CASE WHEN HR_Sector IS NULL THEN 1 ELSE 0 END) FROM fact_workforce_snapshot))
) AS t(metric, row_count)
