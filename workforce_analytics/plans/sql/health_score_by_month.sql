-- Health score per business unit within each snapshot month (DuckDB), every input restricted to the month.
WITH base AS (
  SELECT *, CAST(date_trunc('month', Snapshot_Date) AS DATE) AS month FROM fact_workforce_snapshot WHERE Snapshot_Date IS NOT NULL
), w AS (
  SELECT *, CAST(Wage AS DOUBLE) AS pay FROM base
), raw AS (
  SELECT *,
         COALESCE(CAST(Attr_tenure AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_change_in_inflation AS DOUBLE), 0e0) * 0.5e0
         + COALESCE(CAST(Attr_prmtn AS DOUBLE), 0e0) * -0.7e0 + COALESCE(CAST(Attr_rating_high AS DOUBLE), 0e0) * -0.4e0
         + COALESCE(CAST(Attr_mgr_change AS DOUBLE), 0e0) * 0.7e0 + COALESCE(CAST(Attr_ltral AS DOUBLE), 0e0) * -0.5e0
         + COALESCE(CAST(HC_Total_Days_On_Leave AS DOUBLE), 0e0) * 0.6e0 + COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 0e0) * -0.6e0 AS r,
         COALESCE(TRY_CAST(Potential AS DOUBLE), 0e0) * 25e0 + COALESCE(CAST(Eligibility_for_Scorecard_Flag AS DOUBLE), 0e0) * 25e0
         + COALESCE(CAST(Attr_OV_Talent_Development AS DOUBLE), 0e0) * 20e0
         + (100e0 - COALESCE(CAST(Attr_OV_Engagement AS DOUBLE), 50e0)) * 0.3e0 AS fr,
         (CAST(Attr_rating_high AS DOUBLE) / 5e0) * 0.7e0 + (CAST(Attr_tenure AS DOUBLE) / 10e0) * 0.3e0 AS mc
  FROM w
), band AS (
  SELECT month, GS, AVG(pay) AS mu, CASE WHEN MIN(pay) = MAX(pay) THEN 0e0 ELSE STDDEV_POP(pay) END AS sd
  FROM w WHERE GS IS NOT NULL GROUP BY month, GS
), scores AS (
  SELECT raw.Employee_ID AS e, raw.month,
         CAST(round(CAST(CAST(CASE WHEN isnan(r) OR r >= 100 THEN 100e0 WHEN r <= 0 THEN 0e0 ELSE r END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS risk_60,
         CAST(round(CAST(CAST(fr AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS flight,
         CASE WHEN mc IS NULL OR isnan(mc) OR mc >= 1 THEN 1e0
              ELSE CAST(round(CAST(CAST(mc AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS mobility,
         CAST(round(CAST(CAST(abs(CASE WHEN band.sd > 0 THEN (raw.pay - band.mu) / band.sd ELSE 0e0 END) AS VARCHAR)
                         AS DECIMAL(38, 20)), 3) AS DOUBLE) AS anomaly
  FROM raw LEFT JOIN band ON raw.GS = band.GS AND raw.month = band.month
), pairs AS (
  SELECT s.month, b.HR_Sector AS u, s.risk_60, s.flight, s.mobility, s.anomaly
  FROM scores s JOIN base b ON s.e = b.Employee_ID AND s.month = b.month
), score_means AS (
  SELECT month, u, AVG(risk_60) AS a, AVG(flight) AS f, AVG(mobility) AS m, AVG(anomaly) AS c FROM pairs GROUP BY month, u
), inputs AS (
  SELECT month, HR_Sector, AVG(CAST(HC_Total_Days_On_Leave AS DOUBLE)) AS avg_absenteeism,
         AVG(CAST(Attr_OV_Engagement AS DOUBLE)) AS avg_engagement, AVG(CAST(Attr_prmtn AS DOUBLE)) AS h
  FROM base GROUP BY month, HR_Sector
), totals AS (
  SELECT month, CAST(round(CAST(CAST(SUM(CAST(FTE_Factor AS DOUBLE)) * 1.01e0 AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS forecast_hc,
         CAST(round(CAST(CAST(AVG(CAST(Attr_OV_Inclusion AS DOUBLE)) * 1.01e0 AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS dei_ratio
  FROM base GROUP BY month
), j AS (
  SELECT i.month, i.HR_Sector, sm.a AS avg_attrition_risk, i.avg_engagement, i.avg_absenteeism, i.h, sm.f, sm.m, sm.c,
         t.dei_ratio, t.forecast_hc
  FROM inputs i LEFT JOIN score_means sm ON i.HR_Sector = sm.u AND i.month = sm.month JOIN totals t ON i.month = t.month
), s AS (
  SELECT *,
         (100e0 - COALESCE(avg_attrition_risk, 50e0)) * 0.25e0
         + least(100e0, COALESCE(h, 50e0)) * 0.15e0
         + least(100e0, COALESCE(avg_engagement, 50e0)) * 0.15e0
         + least(100e0, COALESCE(dei_ratio, 0.5e0) * 100) * 0.15e0
         + (100e0 - least(100e0, COALESCE(avg_absenteeism, 10e0) * 10)) * 0.1e0
         + least(100e0, COALESCE(m, 0.5e0) * 100) * 0.1e0
         + (100e0 - least(100e0, COALESCE(f, 40e0))) * 0.05e0
         + (100e0 - least(100e0, COALESCE(c, 1e0) * 20)) * 0.05e0 AS total
  FROM j
)
SELECT month, HR_Sector, CAST(round(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS workforce_health_score,
       avg_attrition_risk, avg_engagement, avg_absenteeism, dei_ratio, forecast_hc
FROM s
