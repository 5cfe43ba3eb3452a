-- Distinct record timestamps with calendar parts.
SELECT record_date, CAST(year(record_date) AS INTEGER) AS year, CAST(month(record_date) AS INTEGER) AS month,
       CAST(day(record_date) AS INTEGER) AS day, CAST(quarter(record_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT record_date FROM silver_demographics WHERE record_date IS NOT NULL) d
