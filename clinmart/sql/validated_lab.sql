-- Bronze rows with the required key; values unchanged.
SELECT * FROM bronze_lab WHERE patient_id IS NOT NULL
