-- Exact duplicate rows and repeated patient keys per patient feed, against a 5% limit.
WITH s AS (
  SELECT 'patient_demographics' AS feed, (SELECT count(*) FROM patient_demographics) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_demographics) d) AS distinct_rows,
         (SELECT count(patient_id) - count(DISTINCT patient_id) FROM patient_demographics) AS repeated_key_rows
  UNION ALL
  SELECT 'patient_diagnosis', (SELECT count(*) FROM patient_diagnosis),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_diagnosis) d),
         (SELECT count(patient_id) - count(DISTINCT patient_id) FROM patient_diagnosis)
  UNION ALL
  SELECT 'lab_results', (SELECT count(*) FROM lab_results),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results) d),
         (SELECT count(patient_id) - count(DISTINCT patient_id) FROM lab_results)
  UNION ALL
  SELECT 'patient_vitals', (SELECT count(*) FROM patient_vitals),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_vitals) d),
         (SELECT count(patient_id) - count(DISTINCT patient_id) FROM patient_vitals)
)
SELECT feed, rows, rows - distinct_rows AS duplicate_rows,
       CASE WHEN rows > 0 THEN (rows - distinct_rows) / rows END AS duplicate_rate,
       repeated_key_rows,
       coalesce(CASE WHEN rows > 0 THEN (rows - distinct_rows) / rows END > 0.05, false) AS breached
FROM s
