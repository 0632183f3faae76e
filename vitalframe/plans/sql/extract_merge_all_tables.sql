-- Rows read per source table and distinct keys held by its raw table after the merge.
SELECT 'customers' AS table_name, count(*) AS source_rows, count(DISTINCT customer_id) AS raw_rows FROM customers
UNION ALL SELECT 'medical_checkups', count(*), count(DISTINCT checkup_id) FROM medical_checkups
UNION ALL SELECT 'blood_pressure_readings', count(*), count(DISTINCT reading_id) FROM blood_pressure_readings
UNION ALL SELECT 'blood_sugar_readings', count(*), count(DISTINCT reading_id) FROM blood_sugar_readings
UNION ALL SELECT 'cholesterol_readings', count(*), count(DISTINCT reading_id) FROM cholesterol_readings
UNION ALL SELECT 'sodium_readings', count(*), count(DISTINCT reading_id) FROM sodium_readings
