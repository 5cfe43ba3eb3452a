-- Bronze rows with the required key; values unchanged.
SELECT * FROM bronze_hospital WHERE hospital_id IS NOT NULL
