-- Per patient and day: vitals readings, lab tests, diagnoses and distinct named hospitals.
WITH e AS (
  SELECT patient_id, TRY_CAST(substr(record_date, 1, 10) AS DATE) AS day, hospital_name, 'v' AS feed
  FROM silver_vitals
  WHERE regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
  UNION ALL
  SELECT patient_id, TRY_CAST(substr(record_date, 1, 10) AS DATE), hospital_name, 'l'
  FROM silver_lab
  WHERE regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
  UNION ALL
  SELECT patient_id, CAST(record_date AS DATE), hospital_name, 'd' FROM silver_diagnosis
)
SELECT patient_id, day, count(*) FILTER (WHERE feed = 'v') AS vitals_readings,
       count(*) FILTER (WHERE feed = 'l') AS lab_tests, count(*) FILTER (WHERE feed = 'd') AS diagnoses,
       count(DISTINCT CASE WHEN hospital_name <> 'Unknown' THEN hospital_name END) AS hospitals
FROM e WHERE day IS NOT NULL GROUP BY patient_id, day
