-- Lab feed with lineage, rows without patient_id dropped.
SELECT patient_id, lab_test_name, hospital_name, technician_name, record_date, hemoglobin, platelets,
       wbc_count, rbc_count, creatinine, sodium, potassium, calcium, bilirubin, test_cost,
       TIMESTAMP '2025-01-01 00:30:00' AS ingestion_timestamp, source_file
FROM lab_results
WHERE patient_id IS NOT NULL
