-- Rows, unparsed dates, late rows and largest lag per feed and batch day.
WITH r AS (
  SELECT 'patient_demographics' AS feed, source_file, record_date FROM patient_demographics
  UNION ALL SELECT 'patient_diagnosis', source_file, record_date FROM patient_diagnosis
  UNION ALL SELECT 'lab_results', source_file, record_date FROM lab_results
  UNION ALL SELECT 'patient_vitals', source_file, record_date FROM patient_vitals
), p AS (
  SELECT feed, TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_day,
         CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
              THEN CAST(TRY_CAST(record_date AS TIMESTAMP) AS DATE) END AS record_day
  FROM r
)
SELECT feed, batch_day, count(*) AS rows, count(*) FILTER (WHERE record_day IS NULL) AS unparsed,
       count(*) FILTER (WHERE batch_day - record_day > 1) AS late_rows,
       CAST(max(batch_day - record_day) AS INTEGER) AS max_lag_days
FROM p GROUP BY feed, batch_day
