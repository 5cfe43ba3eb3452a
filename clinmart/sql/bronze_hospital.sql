-- Hospital feed with lineage, rows without hospital_id dropped.
SELECT hospital_id, hospital_name, city, state, record_date, bed_capacity, icu_beds, staff_count,
       patient_load, equipment_score, avg_wait_time, surgery_count, emergency_cases, infection_rate,
       utilization_rate, TIMESTAMP '2025-01-01 00:30:00' AS ingestion_timestamp, source_file
FROM hospital_info
WHERE hospital_id IS NOT NULL
