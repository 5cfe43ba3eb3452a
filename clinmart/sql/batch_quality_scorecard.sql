-- Per delivered vitals file: rows, missing ids and pressures, bad heart rates and duplicates.
WITH c AS (SELECT *, count(*) AS n FROM patient_vitals GROUP BY ALL)
SELECT source_file, TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_day,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN patient_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_patient_ids,
       sum(CASE WHEN blood_pressure_sys IS NULL THEN n ELSE 0 END) / sum(n) AS null_sys_rate,
       CAST(sum(CASE WHEN heart_rate IS NOT NULL AND (isnan(heart_rate) OR NOT heart_rate BETWEEN 30 AND 200)
                     THEN n ELSE 0 END) AS BIGINT) AS bad_heart_rate,
       CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
FROM c GROUP BY source_file
