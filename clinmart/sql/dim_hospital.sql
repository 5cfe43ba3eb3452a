-- One row per hospital id (ids are engine-specific hashes; compare the other columns).
SELECT hospital_id, hospital_name, city, state, bed_capacity, icu_beds FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_id
                               ORDER BY hospital_name ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST,
                                        bed_capacity ASC NULLS FIRST, icu_beds ASC NULLS FIRST) AS rn
  FROM silver_hospital WHERE hospital_id IS NOT NULL
) ranked WHERE rn = 1
