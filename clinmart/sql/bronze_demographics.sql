-- Demographics feed with lineage, rows without patient_id dropped.
SELECT patient_id, patient_name, gender, city, record_date, age, income_index, health_score,
       lifestyle_risk, exercise_hours, sleep_hours, alcohol_index, smoking_index, diet_score,
       insurance_score, updated_at, TIMESTAMP '2025-01-01 00:30:00' AS ingestion_timestamp, source_file
FROM patient_demographics
WHERE patient_id IS NOT NULL
