-- The daily trends report at calendar-day grain.
SELECT record_date, CAST(year(record_date) AS INTEGER) AS year, CAST(month(record_date) AS INTEGER) AS month,
       count(patient_id) AS total_records, count(DISTINCT patient_id) AS unique_patients,
       CASE WHEN bool_or(isnan(oxygen_level)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(oxygen_level) THEN CAST(CAST(oxygen_level AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(oxygen_level)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_oxygen_level,
       CASE WHEN bool_or(isnan(heart_rate)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(heart_rate) THEN CAST(CAST(heart_rate AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(heart_rate)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_heart_rate,
       CASE WHEN bool_or(isnan(severity_score)) THEN 'NaN'::DOUBLE ELSE round(CAST(format('{:.20f}', CAST(CAST(sum(CASE WHEN NOT isnan(severity_score) THEN CAST(CAST(severity_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(severity_score)) AS DECIMAL(38, 20)), 2)::DOUBLE END AS avg_severity_score
FROM (SELECT CAST(record_date AS DATE) AS record_date, patient_id, oxygen_level, heart_rate, severity_score
      FROM fact_patient_health_metrics WHERE record_date IS NOT NULL) f
GROUP BY record_date
ORDER BY record_date
