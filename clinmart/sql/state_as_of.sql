-- The merged patient table after every demographics batch up to 2024-06-30.
WITH r AS (
  SELECT CASE WHEN regexp_matches(trim(patient_id), '^[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(trim(patient_id), '^([0-9]+)', 1) AS BIGINT) END AS patient_id,
         patient_name, gender, city, record_date, age, income_index, health_score, lifestyle_risk, exercise_hours,
         sleep_hours, alcohol_index, smoking_index, diet_score, insurance_score, updated_at,
         CAST(TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS TIMESTAMP)
           + INTERVAL 30 MINUTE AS ingestion_timestamp,
         source_file,
         TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_day,
         landed_at
  FROM patient_demographics
)
SELECT patient_id, patient_name, gender, city, record_date, age, income_index, health_score, lifestyle_risk,
       exercise_hours, sleep_hours, alcohol_index, smoking_index, diet_score, insurance_score, updated_at,
       ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY patient_id
           ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, batch_day DESC NULLS LAST, source_file,
                    patient_name NULLS FIRST, gender NULLS FIRST, city NULLS FIRST, record_date NULLS FIRST,
                    age NULLS FIRST, income_index NULLS FIRST, health_score NULLS FIRST, lifestyle_risk NULLS FIRST,
                    exercise_hours NULLS FIRST, sleep_hours NULLS FIRST, alcohol_index NULLS FIRST,
                    smoking_index NULLS FIRST, diet_score NULLS FIRST, insurance_score NULLS FIRST,
                    ingestion_timestamp NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM r WHERE patient_id IS NOT NULL AND batch_day <= DATE '2024-06-30'
) ranked WHERE rn = 1
