-- Encounters, patients, mean severity and total cost per doctor and hospital.
SELECT doctor_name, hospital_name, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
       CASE WHEN bool_or(isnan(severity_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(severity_score) THEN CAST(CAST(severity_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(severity_score) END AS avg_severity_score, sum(treatment_cost) AS total_treatment_cost
FROM silver_diagnosis WHERE doctor_name IS NOT NULL GROUP BY doctor_name, hospital_name
