-- Vitals feed with lineage, rows without patient_id dropped.
SELECT patient_id, patient_name, hospital_name, record_date, device_type, heart_rate,
       blood_pressure_sys, blood_pressure_dia, oxygen_level, body_temp, respiration_rate,
       glucose_level, cholesterol, bmi, stress_index,
       TIMESTAMP '2025-01-01 00:30:00' AS ingestion_timestamp, source_file
FROM patient_vitals
WHERE patient_id IS NOT NULL
