-- Bronze rows with the required key; values unchanged.
SELECT * FROM bronze_diagnosis WHERE patient_id IS NOT NULL
