-- Bronze readings with a patient, a heart rate of 30-200 and a systolic pressure.
SELECT * FROM bronze_vitals
WHERE patient_id IS NOT NULL AND heart_rate BETWEEN 30 AND 200 AND NOT isnan(heart_rate)
  AND blood_pressure_sys IS NOT NULL
