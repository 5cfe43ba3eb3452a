-- Fact rows and mean risk score per BMI band.
SELECT bmi_category, count(*) AS patient_count, CASE WHEN bool_or(isnan(risk_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(risk_score) THEN CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(risk_score) END AS avg_risk_score
FROM fact_patient_health_metrics GROUP BY bmi_category
