-- Patients and mean health indices per age band and gender.
SELECT age_band, gender, count(DISTINCT patient_id) AS patients, CASE WHEN bool_or(isnan(hs)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(hs) THEN CAST(CAST(hs AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(hs) END AS avg_health_score,
       CASE WHEN bool_or(isnan(lr)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(lr) THEN CAST(CAST(lr AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(lr) END AS avg_lifestyle_risk, CASE WHEN bool_or(isnan(si)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(si) THEN CAST(CAST(si AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(si) END AS avg_smoking_index
FROM (
  SELECT p.patient_id, p.gender,
         CASE WHEN p.age BETWEEN 0 AND 17 THEN '0-17' WHEN p.age BETWEEN 18 AND 34 THEN '18-34'
              WHEN p.age BETWEEN 35 AND 49 THEN '35-49' WHEN p.age BETWEEN 50 AND 64 THEN '50-64'
              WHEN p.age >= 65 THEN '65+' ELSE 'unknown' END AS age_band,
         CASE WHEN NOT isnan(s.health_score) THEN s.health_score END AS hs,
         CASE WHEN NOT isnan(s.lifestyle_risk) THEN s.lifestyle_risk END AS lr,
         CASE WHEN NOT isnan(s.smoking_index) THEN s.smoking_index END AS si
  FROM dim_patient p JOIN silver_demographics s ON p.patient_id = s.patient_id
) j
GROUP BY age_band, gender
