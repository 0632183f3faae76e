-- Values repeated in the raw columns declared unique, with their row counts.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'customers', 'email', email, count(*) FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'medical_checkups', 'checkup_id', CAST(checkup_id AS VARCHAR), count(*) FROM medical_checkups
  WHERE checkup_id IS NOT NULL GROUP BY checkup_id HAVING count(*) > 1
UNION ALL SELECT 'blood_pressure_readings', 'reading_id', CAST(reading_id AS VARCHAR), count(*) FROM blood_pressure_readings
  WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
UNION ALL SELECT 'blood_sugar_readings', 'reading_id', CAST(reading_id AS VARCHAR), count(*) FROM blood_sugar_readings
  WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
UNION ALL SELECT 'cholesterol_readings', 'reading_id', CAST(reading_id AS VARCHAR), count(*) FROM cholesterol_readings
  WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
UNION ALL SELECT 'sodium_readings', 'reading_id', CAST(reading_id AS VARCHAR), count(*) FROM sodium_readings
  WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
