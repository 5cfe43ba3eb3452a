-- Cleaned vitals: typed id, defaulted hospital name, sign-corrected heart rate and temperature.
SELECT DISTINCT * FROM (
  SELECT CASE WHEN regexp_matches(trim(patient_id), '^[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(trim(patient_id), '^([0-9]+)', 1) AS BIGINT) END AS patient_id,
         patient_name,
         CASE WHEN hospital_name IS NULL OR lower(hospital_name) = 'nan' OR trim(hospital_name) = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                  string_split(trim(regexp_replace(hospital_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS hospital_name,
         record_date, device_type, abs(heart_rate) AS heart_rate, blood_pressure_sys, blood_pressure_dia,
         oxygen_level, abs(body_temp) AS body_temp, respiration_rate, glucose_level, cholesterol, bmi,
         stress_index, ingestion_timestamp, source_file
  FROM bronze_vitals
) cleaned
WHERE patient_id IS NOT NULL
