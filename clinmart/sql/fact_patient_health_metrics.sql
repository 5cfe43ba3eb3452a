-- Each cleaned demographics row with its patient's all-time means, risk score and BMI band.
WITH v AS (
  SELECT patient_id, CASE WHEN bool_or(isnan(heart_rate)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(heart_rate) THEN CAST(CAST(heart_rate AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(heart_rate) END AS heart_rate, CASE WHEN bool_or(isnan(blood_pressure_sys)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(blood_pressure_sys) THEN CAST(CAST(blood_pressure_sys AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(blood_pressure_sys) END AS blood_pressure_sys,
         CASE WHEN bool_or(isnan(blood_pressure_dia)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(blood_pressure_dia) THEN CAST(CAST(blood_pressure_dia AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(blood_pressure_dia) END AS blood_pressure_dia, CASE WHEN bool_or(isnan(oxygen_level)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(oxygen_level) THEN CAST(CAST(oxygen_level AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(oxygen_level) END AS oxygen_level,
         CASE WHEN bool_or(isnan(cholesterol)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(cholesterol) THEN CAST(CAST(cholesterol AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(cholesterol) END AS cholesterol, CASE WHEN bool_or(isnan(glucose_level)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(glucose_level) THEN CAST(CAST(glucose_level AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(glucose_level) END AS glucose_level, CASE WHEN bool_or(isnan(bmi)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(bmi) THEN CAST(CAST(bmi AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(bmi) END AS bmi
  FROM silver_vitals GROUP BY patient_id
), d AS (
  SELECT patient_id, CASE WHEN bool_or(isnan(severity_score)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(severity_score) THEN CAST(CAST(severity_score AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(severity_score) END AS severity_score, CASE WHEN bool_or(isnan(risk_probability)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(risk_probability) THEN CAST(CAST(risk_probability AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(risk_probability) END AS risk_probability,
         CASE WHEN bool_or(isnan(treatment_cost)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(treatment_cost) THEN CAST(CAST(treatment_cost AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(treatment_cost) END AS treatment_cost, CASE WHEN bool_or(isnan(recovery_days)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(recovery_days) THEN CAST(CAST(recovery_days AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(recovery_days) END AS recovery_days
  FROM silver_diagnosis GROUP BY patient_id
), l AS (
  SELECT patient_id, CASE WHEN bool_or(isnan(sodium)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(sodium) THEN CAST(CAST(sodium AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(sodium) END AS sodium, CASE WHEN bool_or(isnan(calcium)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(calcium) THEN CAST(CAST(calcium AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(calcium) END AS calcium, CASE WHEN bool_or(isnan(platelets)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(platelets) THEN CAST(CAST(platelets AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(platelets) END AS platelets
  FROM silver_lab GROUP BY patient_id
)
SELECT s.patient_id, s.record_date, v.heart_rate, v.blood_pressure_sys, v.blood_pressure_dia,
       v.oxygen_level, v.cholesterol, v.glucose_level, v.bmi,
       CASE WHEN v.bmi < 18.5 THEN 'Underweight' WHEN v.bmi < 25 THEN 'Normal'
            WHEN v.bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_category,
       d.severity_score, d.risk_probability, d.treatment_cost, d.recovery_days,
       0.3::DOUBLE * coalesce(v.cholesterol, 0) + 0.25::DOUBLE * coalesce(v.glucose_level, 0)
         + 0.2::DOUBLE * coalesce(v.bmi, 0) + 0.15::DOUBLE * coalesce(d.severity_score, 0)
         + 0.1::DOUBLE * coalesce(CAST(s.age AS DOUBLE), 0) AS risk_score,
       l.sodium, l.calcium, l.platelets
FROM silver_demographics s
LEFT JOIN v ON s.patient_id = v.patient_id
LEFT JOIN d ON s.patient_id = d.patient_id
LEFT JOIN l ON s.patient_id = l.patient_id
WHERE s.patient_id IS NOT NULL
