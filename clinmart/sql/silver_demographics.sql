-- Cleaned demographics: typed id, tidy name, capped age, gender, decoded city and state, parsed date.
SELECT DISTINCT * FROM (
  SELECT patient_id, patient_name, gender, city, record_date, age, income_index, health_score,
         lifestyle_risk, exercise_hours, sleep_hours, alcohol_index, smoking_index, diet_score,
         insurance_score, updated_at, ingestion_timestamp, source_file,
         CASE city WHEN 'Ahmedabad' THEN 'Gujarat' WHEN 'Bengaluru' THEN 'Karnataka'
                   WHEN 'Chennai' THEN 'Tamil Nadu' WHEN 'Dehradun' THEN 'Uttarakhand'
                   WHEN 'Hyderabad' THEN 'Telangana' END AS state
  FROM (
    SELECT CASE WHEN regexp_matches(trim(patient_id), '^[0-9]+(\.[0-9]*)?$')
                THEN TRY_CAST(regexp_extract(trim(patient_id), '^([0-9]+)', 1) AS BIGINT) END AS patient_id,
           CASE WHEN patient_name IS NOT NULL THEN array_to_string(list_transform(
                  string_split(trim(regexp_replace(patient_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS patient_name,
           CASE WHEN lower(gender) IN ('m', 'male') THEN 'Male'
                WHEN lower(gender) IN ('f', 'female') THEN 'Female' ELSE 'Other' END AS gender,
           CASE city WHEN 'A' THEN 'Ahmedabad' WHEN 'B' THEN 'Bengaluru' WHEN 'C' THEN 'Chennai'
                     WHEN 'D' THEN 'Dehradun' WHEN 'E' THEN 'Hyderabad' ELSE city END AS city,
           CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
                THEN TRY_CAST(record_date AS TIMESTAMP) END AS record_date,
           CASE WHEN TRY_CAST(round(age) AS INTEGER) > 90 THEN 90
                WHEN NOT isnan(age) THEN TRY_CAST(round(age) AS INTEGER) END AS age,
           income_index, health_score, lifestyle_risk, exercise_hours, sleep_hours, alcohol_index,
           smoking_index, diet_score, insurance_score, updated_at, ingestion_timestamp, source_file
    FROM bronze_demographics
  ) typed
  WHERE patient_id IS NOT NULL
) cleaned
