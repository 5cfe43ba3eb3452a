-- Patients, patient share, encounters and clinical means per diagnosis code.
SELECT diagnosis_code, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) / (SELECT count(DISTINCT patient_id) FROM silver_diagnosis) AS patient_share,
       count(*) AS encounters, CASE WHEN bool_or(isnan(severity_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(severity_score) THEN CAST(CAST(severity_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(severity_score) END AS avg_severity_score,
       CASE WHEN bool_or(isnan(treatment_cost)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(treatment_cost) THEN CAST(CAST(treatment_cost AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(treatment_cost) END AS avg_treatment_cost, CASE WHEN bool_or(isnan(recovery_days)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(recovery_days) THEN CAST(CAST(recovery_days AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(recovery_days) END AS avg_recovery_days
FROM silver_diagnosis WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code
