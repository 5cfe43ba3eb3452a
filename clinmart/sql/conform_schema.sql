-- Non-NULL and failed numeric conversions of the lab feed's text measures.
SELECT 'platelets' AS column_name, count(platelets) AS non_null_values,
       count(*) FILTER (WHERE platelets IS NOT NULL AND NOT regexp_matches(trim(platelets), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND lower(trim(platelets)) <> 'nan') AS failed_values
FROM lab_results
UNION ALL
SELECT 'sodium', count(sodium),
       count(*) FILTER (WHERE sodium IS NOT NULL AND NOT regexp_matches(trim(sodium), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND lower(trim(sodium)) <> 'nan')
FROM lab_results
UNION ALL
SELECT 'calcium', count(calcium),
       count(*) FILTER (WHERE calcium IS NOT NULL AND NOT regexp_matches(trim(calcium), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND lower(trim(calcium)) <> 'nan')
FROM lab_results
