-- Distinct patients and rounded means per BMI band.
SELECT bmi_category, count(DISTINCT patient_id) AS total_patients,
       CASE WHEN bool_or(isnan(cholesterol)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(cholesterol) THEN CAST(CAST(cholesterol AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(cholesterol)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_cholesterol,
       CASE WHEN bool_or(isnan(glucose_level)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(glucose_level) THEN CAST(CAST(glucose_level AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(glucose_level)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_glucose_level,
       CASE WHEN bool_or(isnan(blood_pressure_sys)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(blood_pressure_sys) THEN CAST(CAST(blood_pressure_sys AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(blood_pressure_sys)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_bp_sys,
       CASE WHEN bool_or(isnan(blood_pressure_dia)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(blood_pressure_dia) THEN CAST(CAST(blood_pressure_dia AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(blood_pressure_dia)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_bp_dia,
       CASE WHEN bool_or(isnan(risk_score)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(risk_score) THEN CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(risk_score)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_risk_score,
       CASE WHEN bool_or(isnan(bmi)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(bmi) THEN CAST(CAST(bmi AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(bmi)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_bmi
FROM fact_patient_health_metrics
GROUP BY bmi_category
