-- Per diagnosing hospital: patients, doctors, per-patient vitals means and share of high-risk patients.
WITH prof AS (
  SELECT patient_id, max(heart_rate) AS heart_rate, max(blood_pressure_sys) AS blood_pressure_sys,
         max(oxygen_level) AS oxygen_level, bool_or(risk_score >= 60) AS high_risk
  FROM fact_patient_health_metrics GROUP BY patient_id
), pairs AS (
  SELECT DISTINCT hospital_name, patient_id FROM silver_diagnosis
), docs AS (
  SELECT hospital_name, count(DISTINCT doctor_name) AS doctors FROM silver_diagnosis GROUP BY hospital_name
), agg AS (
  SELECT p.hospital_name, count(*) AS patients, CASE WHEN bool_or(isnan(heart_rate)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(heart_rate) THEN CAST(CAST(heart_rate AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(heart_rate) END AS avg_heart_rate,
         CASE WHEN bool_or(isnan(blood_pressure_sys)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(blood_pressure_sys) THEN CAST(CAST(blood_pressure_sys AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(blood_pressure_sys) END AS avg_bp_sys, CASE WHEN bool_or(isnan(oxygen_level)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(oxygen_level) THEN CAST(CAST(oxygen_level AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(oxygen_level) END AS avg_oxygen_level,
         count(*) FILTER (WHERE high_risk) AS high_risk_patients
  FROM pairs p LEFT JOIN prof ON p.patient_id = prof.patient_id GROUP BY p.hospital_name
)
SELECT a.hospital_name, a.patients, d.doctors, a.avg_heart_rate, a.avg_bp_sys, a.avg_oxygen_level,
       100.0::DOUBLE * a.high_risk_patients / a.patients AS morbidity_pct
FROM agg a LEFT JOIN docs d ON a.hospital_name = d.hospital_name
