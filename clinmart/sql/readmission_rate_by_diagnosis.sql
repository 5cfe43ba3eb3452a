-- Thirty-day readmission rate per diagnosis code.
WITH o AS (SELECT DISTINCT patient_id, discharge_date, readmitted_30d FROM patient_outcomes),
d AS (
  SELECT DISTINCT patient_id, diagnosis_code, CAST(record_date AS DATE) AS day
  FROM silver_diagnosis WHERE diagnosis_code IS NOT NULL AND record_date IS NOT NULL
),
m AS (
  SELECT d.diagnosis_code, o.patient_id, o.discharge_date, max(CASE WHEN o.readmitted_30d = 1 THEN 1 ELSE 0 END) AS r
  FROM o JOIN d ON o.patient_id = d.patient_id
   AND d.day BETWEEN o.discharge_date - INTERVAL 30 DAY AND o.discharge_date
  GROUP BY d.diagnosis_code, o.patient_id, o.discharge_date
)
SELECT diagnosis_code, count(*) AS discharges, CAST(sum(r) AS BIGINT) AS readmissions,
       sum(r) / count(*) AS readmission_rate
FROM m GROUP BY diagnosis_code
