-- Records with a patient and an age of 0-120, then each patient's latest by update time.
SELECT patient_id, patient_name, gender, city, record_date, age, income_index, health_score, lifestyle_risk,
       exercise_hours, sleep_hours, alcohol_index, smoking_index, diet_score, insurance_score, updated_at,
       ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY patient_id
           ORDER BY updated_at DESC NULLS LAST, patient_name NULLS FIRST, gender NULLS FIRST, city NULLS FIRST,
                    record_date NULLS FIRST, age NULLS FIRST, income_index NULLS FIRST, health_score NULLS FIRST,
                    lifestyle_risk NULLS FIRST, exercise_hours NULLS FIRST, sleep_hours NULLS FIRST,
                    alcohol_index NULLS FIRST, smoking_index NULLS FIRST, diet_score NULLS FIRST,
                    insurance_score NULLS FIRST, ingestion_timestamp NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM bronze_demographics
  WHERE patient_id IS NOT NULL AND age BETWEEN 0 AND 120 AND NOT isnan(age)
) r WHERE rn = 1
