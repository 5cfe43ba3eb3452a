-- Vitals readings collapsed across files, keeping the smallest source_file's lineage.
SELECT patient_id, patient_name, hospital_name, record_date, device_type, heart_rate, blood_pressure_sys,
       blood_pressure_dia, oxygen_level, body_temp, respiration_rate, glucose_level, cholesterol, bmi,
       stress_index, ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY patient_id, patient_name, hospital_name, record_date, device_type, heart_rate,
                        blood_pressure_sys, blood_pressure_dia, oxygen_level, body_temp, respiration_rate,
                        glucose_level, cholesterol, bmi, stress_index
           ORDER BY source_file, ingestion_timestamp) AS rn
  FROM bronze_vitals
) r WHERE rn = 1
