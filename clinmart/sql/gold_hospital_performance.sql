-- Every fact row paired with every encounter of its patient, grouped by the encounter's hospital.
SELECT d.hospital_name, count(DISTINCT f.patient_id) AS total_patients, CASE WHEN bool_or(isnan(f.risk_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(f.risk_score) THEN CAST(CAST(f.risk_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(f.risk_score) END AS avg_risk_score,
       CASE WHEN bool_or(isnan(f.recovery_days)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(f.recovery_days) THEN CAST(CAST(f.recovery_days AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(f.recovery_days) END AS avg_recovery_days, CASE WHEN bool_or(isnan(f.treatment_cost)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(f.treatment_cost) THEN CAST(CAST(f.treatment_cost AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(f.treatment_cost) END AS avg_treatment_cost
FROM fact_patient_health_metrics f
LEFT JOIN (SELECT patient_id, hospital_name FROM silver_diagnosis) d ON f.patient_id = d.patient_id
GROUP BY d.hospital_name
