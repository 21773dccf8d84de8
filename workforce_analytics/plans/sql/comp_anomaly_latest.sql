-- Pay outliers among current employees with statistics over current snapshots (DuckDB).
WITH c AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Snapshot_Date DESC, Load_Timestamp DESC, Record_ID DESC) AS rn
    FROM fact_workforce_snapshot
    WHERE Employee_ID IS NOT NULL AND Snapshot_Date IS NOT NULL AND Employee_ID <> 99999999) WHERE rn = 1),
s AS (SELECT Employee_ID, GS, CAST(Wage AS DOUBLE) AS Wage FROM c),
b AS (SELECT GS, AVG(Wage) AS band_avg_comp, CASE WHEN MIN(Wage) = MAX(Wage) THEN 0e0 ELSE STDDEV_POP(Wage) END AS band_std_comp
      FROM s WHERE GS IS NOT NULL GROUP BY GS),
z AS (SELECT s.*, b.band_avg_comp, b.band_std_comp,
             CASE WHEN b.band_std_comp > 0 THEN (s.Wage - b.band_avg_comp) / b.band_std_comp ELSE 0e0 END AS z_score
      FROM s LEFT JOIN b ON s.GS = b.GS),
a AS (SELECT *, CAST(round(CAST(CAST(abs(z_score) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS anomaly_score FROM z)
SELECT Employee_ID, GS, Wage, band_avg_comp, band_std_comp, z_score, anomaly_score,
       CASE WHEN anomaly_score >= 2.5 THEN 'High' WHEN anomaly_score >= 1.5 THEN 'Medium' ELSE 'Low' END AS anomaly_flag
FROM a
