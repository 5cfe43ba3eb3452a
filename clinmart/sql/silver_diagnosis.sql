-- Cleaned encounters: typed id, defaulted names, upper-cased code, parsed date.
SELECT DISTINCT * FROM (
  SELECT CASE WHEN regexp_matches(trim(patient_id), '^[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(trim(patient_id), '^([0-9]+)', 1) AS BIGINT) END AS patient_id,
         upper(trim(diagnosis_code)) AS diagnosis_code,
         CASE WHEN doctor_name IS NULL OR lower(doctor_name) = 'nan' OR trim(doctor_name) = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                  string_split(trim(regexp_replace(doctor_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS doctor_name,
         CASE WHEN hospital_name IS NULL OR lower(hospital_name) = 'nan' OR trim(hospital_name) = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                  string_split(trim(regexp_replace(hospital_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS hospital_name,
         CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
              THEN TRY_CAST(record_date AS TIMESTAMP) END AS record_date,
         severity_score, risk_probability, treatment_cost, medication_count, visit_duration,
         readmission_risk, insurance_claim, procedure_count, recovery_days, comorbidity_score,
         ingestion_timestamp, source_file
  FROM bronze_diagnosis
) cleaned
WHERE patient_id IS NOT NULL
