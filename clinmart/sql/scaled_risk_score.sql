-- 0-100 score per patient from conditional points on age, pressure, BMI, glucose and cholesterol.
WITH prof AS (
  SELECT patient_id, max(blood_pressure_sys) AS bp, max(bmi) AS bmi, max(glucose_level) AS glu,
         max(cholesterol) AS chol
  FROM fact_patient_health_metrics GROUP BY patient_id
)
SELECT p.patient_id, CAST(least(greatest(
         (CASE WHEN p.age >= 65 THEN 25 ELSE 0 END)
       + (CASE WHEN NOT isnan(f.bp) AND f.bp >= 140 THEN 25 ELSE 0 END)
       + (CASE WHEN NOT isnan(f.bmi) AND f.bmi >= 30 THEN 20 ELSE 0 END)
       + (CASE WHEN NOT isnan(f.glu) AND f.glu >= 126 THEN 15 ELSE 0 END)
       + (CASE WHEN NOT isnan(f.chol) AND f.chol >= 240 THEN 15 ELSE 0 END), 0), 100) AS INTEGER) AS scaled_score
FROM dim_patient p LEFT JOIN prof f ON p.patient_id = f.patient_id
