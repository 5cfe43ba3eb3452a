-- Distinct diagnosis codes with encounter and patient counts.
SELECT diagnosis_code, count(*) AS encounters, count(DISTINCT patient_id) AS patients
FROM silver_diagnosis WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code
