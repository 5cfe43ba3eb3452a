-- Passes and failures of each feed's required-key rule.
SELECT 'hospital_info' AS table_name, 'valid_hospital_id' AS rule_name,
       count(*) FILTER (WHERE hospital_id IS NOT NULL) AS passed, count(*) FILTER (WHERE hospital_id IS NULL) AS failed
FROM hospital_info
UNION ALL
SELECT 'patient_demographics', 'valid_patient_id', count(*) FILTER (WHERE patient_id IS NOT NULL),
       count(*) FILTER (WHERE patient_id IS NULL) FROM patient_demographics
UNION ALL
SELECT 'patient_diagnosis', 'valid_diagnosis_patient', count(*) FILTER (WHERE patient_id IS NOT NULL),
       count(*) FILTER (WHERE patient_id IS NULL) FROM patient_diagnosis
UNION ALL
SELECT 'lab_results', 'valid_lab_patient', count(*) FILTER (WHERE patient_id IS NOT NULL),
       count(*) FILTER (WHERE patient_id IS NULL) FROM lab_results
UNION ALL
SELECT 'patient_vitals', 'valid_vitals_patient', count(*) FILTER (WHERE patient_id IS NOT NULL),
       count(*) FILTER (WHERE patient_id IS NULL) FROM patient_vitals
