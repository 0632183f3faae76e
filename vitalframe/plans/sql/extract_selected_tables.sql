-- All six source tables extracted, with their row counts.
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL SELECT 'medical_checkups', count(*) FROM medical_checkups
UNION ALL SELECT 'blood_pressure_readings', count(*) FROM blood_pressure_readings
UNION ALL SELECT 'blood_sugar_readings', count(*) FROM blood_sugar_readings
UNION ALL SELECT 'cholesterol_readings', count(*) FROM cholesterol_readings
UNION ALL SELECT 'sodium_readings', count(*) FROM sodium_readings
