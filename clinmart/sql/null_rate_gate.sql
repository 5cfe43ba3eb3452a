-- Share of NULL systolic pressure against its critical 5% limit.
SELECT 'blood_pressure_sys' AS column_name,
       avg(CASE WHEN blood_pressure_sys IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_rate,
       0.05::DOUBLE AS max_rate,
       coalesce(avg(CASE WHEN blood_pressure_sys IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE > 0.05, false) AS breached,
       true AS critical
FROM patient_vitals
