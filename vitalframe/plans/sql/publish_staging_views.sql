-- Row counts of the six staging views.
SELECT 'stg_customers' AS view_name, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_medical_checkups', count(*) FROM stg_medical_checkups
UNION ALL SELECT 'stg_blood_pressure_readings', count(*) FROM stg_blood_pressure_readings
UNION ALL SELECT 'stg_blood_sugar_readings', count(*) FROM stg_blood_sugar_readings
UNION ALL SELECT 'stg_cholesterol_readings', count(*) FROM stg_cholesterol_readings
UNION ALL SELECT 'stg_sodium_readings', count(*) FROM stg_sodium_readings
