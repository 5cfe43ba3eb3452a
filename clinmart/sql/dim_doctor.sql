-- Distinct doctor and hospital pairs with a doctor name.
SELECT DISTINCT doctor_name, hospital_name FROM silver_diagnosis WHERE doctor_name IS NOT NULL
