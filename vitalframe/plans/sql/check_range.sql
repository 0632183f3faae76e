-- Staged values outside their declared inclusive ranges (NULL passes).
SELECT 'stg_customers' AS table_name, 'age_years' AS column_name,
  count(*) FILTER (WHERE age_years < 0 OR age_years > 150) AS failing_rows FROM stg_customers
UNION ALL SELECT 'stg_medical_checkups', 'bmi', count(*) FILTER (WHERE bmi < 10 OR bmi > 80) FROM stg_medical_checkups
UNION ALL SELECT 'stg_medical_checkups', 'height_cm', count(*) FILTER (WHERE height_cm < 50 OR height_cm > 250) FROM stg_medical_checkups
UNION ALL SELECT 'stg_medical_checkups', 'weight_kg', count(*) FILTER (WHERE weight_kg < 10 OR weight_kg > 500) FROM stg_medical_checkups
UNION ALL SELECT 'stg_cholesterol_readings', 'total_hdl_ratio', count(*) FILTER (WHERE total_hdl_ratio < 1 OR total_hdl_ratio > 15) FROM stg_cholesterol_readings
UNION ALL SELECT 'stg_sodium_readings', 'sodium_level', count(*) FILTER (WHERE sodium_level < 100 OR sodium_level > 200) FROM stg_sodium_readings
