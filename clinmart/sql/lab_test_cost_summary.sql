-- Tests, patients, total cost and mean sodium per lab test and hospital.
SELECT lab_test_name, hospital_name, count(*) AS tests, count(DISTINCT patient_id) AS patients,
       sum(test_cost) AS total_cost, CASE WHEN bool_or(isnan(sodium)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(sodium) THEN CAST(CAST(sodium AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(sodium) END AS avg_sodium
FROM silver_lab GROUP BY lab_test_name, hospital_name
