-- Distinct patients and rounded means per patient city.
SELECT city, count(DISTINCT patient_id) AS total_patients,
       CASE WHEN bool_or(isnan(risk_score)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(risk_score) THEN CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(risk_score)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_risk_score,
       CASE WHEN bool_or(isnan(treatment_cost)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(treatment_cost) THEN CAST(CAST(treatment_cost AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(treatment_cost)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_treatment_cost,
       CASE WHEN bool_or(isnan(recovery_days)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(recovery_days) THEN CAST(CAST(recovery_days AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(recovery_days)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_recovery_days,
       CASE WHEN bool_or(isnan(severity_score)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(severity_score) THEN CAST(CAST(severity_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(severity_score)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_severity_score
FROM (SELECT f.*, p.city FROM fact_patient_health_metrics f JOIN dim_patient p ON f.patient_id = p.patient_id) j
GROUP BY city
