-- One summary row over the whole fact.
SELECT count(DISTINCT patient_id) AS total_patients, CASE WHEN bool_or(isnan(heart_rate)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(heart_rate) THEN CAST(CAST(heart_rate AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(heart_rate) END AS avg_heart_rate,
       CASE WHEN bool_or(isnan(cholesterol)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(cholesterol) THEN CAST(CAST(cholesterol AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(cholesterol) END AS avg_cholesterol, CASE WHEN bool_or(isnan(glucose_level)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(glucose_level) THEN CAST(CAST(glucose_level AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(glucose_level) END AS avg_glucose, CASE WHEN bool_or(isnan(bmi)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(bmi) THEN CAST(CAST(bmi AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(bmi) END AS avg_bmi,
       CASE WHEN bool_or(isnan(risk_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(risk_score) THEN CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(risk_score) END AS avg_risk_score
FROM fact_patient_health_metrics
