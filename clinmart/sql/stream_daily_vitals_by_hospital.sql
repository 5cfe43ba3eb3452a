-- Per day and hospital over all cleaned readings: readings, patients and vitals means.
WITH c AS (
  SELECT CASE WHEN regexp_matches(trim(patient_id), '^[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(trim(patient_id), '^([0-9]+)', 1) AS BIGINT) END AS pid,
         CASE WHEN hospital_name IS NULL OR lower(hospital_name) = 'nan' OR trim(hospital_name) = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                  string_split(trim(regexp_replace(hospital_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS hospital_name,
         CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(record_date, 1, 10) AS DATE) END AS day,
         CASE WHEN NOT isnan(abs(heart_rate)) THEN abs(heart_rate) END AS hr,
         CASE WHEN NOT isnan(oxygen_level) THEN oxygen_level END AS ox
  FROM patient_vitals WHERE patient_id IS NOT NULL
)
SELECT day, hospital_name, count(*) AS readings, count(DISTINCT pid) AS patients,
       avg(hr) AS avg_heart_rate, avg(ox) AS avg_oxygen_level
FROM c WHERE pid IS NOT NULL AND day IS NOT NULL GROUP BY day, hospital_name
