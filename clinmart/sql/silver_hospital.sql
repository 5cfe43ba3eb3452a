-- Cleaned facility reports; hospital_id is a hash of the other source columns (values not comparable across engines).
SELECT DISTINCT * FROM (
  SELECT substr(md5(concat_ws('|', coalesce(hospital_name, '<null>'), coalesce(city, '<null>'),
              coalesce(state, '<null>'), coalesce(record_date, '<null>'),
              coalesce(CAST(bed_capacity AS VARCHAR), '<null>'), coalesce(CAST(icu_beds AS VARCHAR), '<null>'),
              coalesce(CAST(staff_count AS VARCHAR), '<null>'), coalesce(CAST(patient_load AS VARCHAR), '<null>'),
              coalesce(CAST(equipment_score AS VARCHAR), '<null>'), coalesce(CAST(avg_wait_time AS VARCHAR), '<null>'),
              coalesce(CAST(surgery_count AS VARCHAR), '<null>'), coalesce(CAST(emergency_cases AS VARCHAR), '<null>'),
              coalesce(CAST(infection_rate AS VARCHAR), '<null>'), coalesce(CAST(utilization_rate AS VARCHAR), '<null>'))), 1, 12)
           AS hospital_id,
         CASE WHEN hospital_name IS NULL OR lower(hospital_name) = 'nan' OR trim(hospital_name) = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                  string_split(trim(regexp_replace(hospital_name, '[^A-Za-z0-9 ]', '', 'g')), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS hospital_name,
         dcity AS city,
         CASE dcity WHEN 'Ahmedabad' THEN 'Gujarat' WHEN 'Bengaluru' THEN 'Karnataka'
                    WHEN 'Chennai' THEN 'Tamil Nadu' WHEN 'Dehradun' THEN 'Uttarakhand'
                    WHEN 'Hyderabad' THEN 'Telangana' END AS state,
         record_date,
         coalesce(CASE WHEN NOT isnan(bed_capacity) THEN TRY_CAST(round(bed_capacity) AS INTEGER) END, 0) AS bed_capacity,
         coalesce(CASE WHEN NOT isnan(icu_beds) THEN TRY_CAST(round(icu_beds) AS INTEGER) END, 0) AS icu_beds,
         coalesce(CASE WHEN NOT isnan(staff_count) THEN TRY_CAST(round(staff_count) AS INTEGER) END, 0) AS staff_count,
         patient_load, equipment_score, avg_wait_time, surgery_count, emergency_cases, infection_rate,
         utilization_rate, ingestion_timestamp, source_file
  FROM (
    SELECT *, CASE city WHEN 'A' THEN 'Ahmedabad' WHEN 'B' THEN 'Bengaluru' WHEN 'C' THEN 'Chennai'
                        WHEN 'D' THEN 'Dehradun' WHEN 'E' THEN 'Hyderabad' ELSE city END AS dcity
    FROM bronze_hospital
  ) decoded
) cleaned
