-- Cleaned lab tests: typed id, defaulted hospital name, tidy names, numeric sodium, calcium, platelets.
SELECT DISTINCT * FROM (
  SELECT CASE WHEN regexp_matches(trim(patient_id), '^[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(trim(patient_id), '^([0-9]+)', 1) AS BIGINT) END AS patient_id,
         CASE WHEN lab_test_name IS NOT NULL THEN array_to_string(list_transform(
                  string_split(trim(regexp_replace(lab_test_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS lab_test_name,
         CASE WHEN hospital_name IS NULL OR lower(hospital_name) = 'nan' OR trim(hospital_name) = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                  string_split(trim(regexp_replace(hospital_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS hospital_name,
         CASE WHEN technician_name IS NOT NULL THEN array_to_string(list_transform(
                  string_split(trim(regexp_replace(technician_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS technician_name,
         record_date, hemoglobin,
         CASE WHEN regexp_matches(trim(platelets), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(platelets) AS DOUBLE)
              WHEN lower(trim(platelets)) = 'nan' THEN 'NaN'::DOUBLE END AS platelets,
         wbc_count, rbc_count, creatinine,
         CASE WHEN regexp_matches(trim(sodium), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(sodium) AS DOUBLE)
              WHEN lower(trim(sodium)) = 'nan' THEN 'NaN'::DOUBLE END AS sodium,
         potassium,
         CASE WHEN regexp_matches(trim(calcium), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(calcium) AS DOUBLE)
              WHEN lower(trim(calcium)) = 'nan' THEN 'NaN'::DOUBLE END AS calcium,
         bilirubin, test_cost, ingestion_timestamp, source_file
  FROM bronze_lab
) cleaned
WHERE patient_id IS NOT NULL
