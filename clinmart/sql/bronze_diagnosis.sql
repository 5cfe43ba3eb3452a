-- Diagnosis feed with lineage, rows without patient_id dropped.
SELECT patient_id, diagnosis_code, doctor_name, hospital_name, record_date, severity_score,
       risk_probability, treatment_cost, medication_count, visit_duration, readmission_risk,
       insurance_claim, procedure_count, recovery_days, comorbidity_score,
       TIMESTAMP '2025-01-01 00:30:00' AS ingestion_timestamp, source_file
FROM patient_diagnosis
WHERE patient_id IS NOT NULL
