-- Encounters, patients and mean severity per diagnosis code and month.
SELECT diagnosis_code, CAST(date_trunc('month', record_date) AS DATE) AS month, count(*) AS encounters,
       count(DISTINCT patient_id) AS patients, CASE WHEN bool_or(isnan(severity_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(severity_score) THEN CAST(CAST(severity_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(severity_score) END AS avg_severity_score
FROM silver_diagnosis WHERE diagnosis_code IS NOT NULL AND record_date IS NOT NULL
GROUP BY diagnosis_code, CAST(date_trunc('month', record_date) AS DATE)
