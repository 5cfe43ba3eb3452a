-- Patients whose cleaned records disagree on gender, city or age (NULL counted as a value).
SELECT * FROM (
  SELECT patient_id, count(*) AS records,
         count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS genders,
         count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS cities,
         count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS ages
  FROM silver_demographics GROUP BY patient_id
) c WHERE genders > 1 OR cities > 1 OR ages > 1
