-- Vitals with impossible values (and NaN) set to NULL; every row kept.
SELECT patient_id, patient_name, hospital_name, record_date, device_type,
       CASE WHEN heart_rate BETWEEN 30 AND 200 AND NOT isnan(heart_rate) THEN heart_rate END AS heart_rate,
       CASE WHEN blood_pressure_sys BETWEEN 60 AND 250 AND NOT isnan(blood_pressure_sys) THEN blood_pressure_sys END AS blood_pressure_sys,
       CASE WHEN blood_pressure_dia BETWEEN 30 AND 150 AND NOT isnan(blood_pressure_dia) THEN blood_pressure_dia END AS blood_pressure_dia,
       CASE WHEN oxygen_level BETWEEN 50 AND 100 AND NOT isnan(oxygen_level) THEN oxygen_level END AS oxygen_level,
       CASE WHEN body_temp BETWEEN 30 AND 43 AND NOT isnan(body_temp) THEN body_temp END AS body_temp,
       respiration_rate, glucose_level, cholesterol, bmi, stress_index, source_file, landed_at
FROM patient_vitals
