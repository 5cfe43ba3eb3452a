-- One row per patient: the smallest row by name, gender, city, age (NULLs first).
SELECT patient_id, patient_name, gender, city, age FROM (
  SELECT patient_id, patient_name, gender, city, age,
         row_number() OVER (PARTITION BY patient_id
                            ORDER BY patient_name ASC NULLS FIRST, gender ASC NULLS FIRST,
                                     city ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
  FROM silver_demographics WHERE patient_id IS NOT NULL
) ranked WHERE rn = 1
