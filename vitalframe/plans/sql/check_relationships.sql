-- Raw child keys that match no parent row, with the number of child rows.
SELECT 'medical_checkups' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, count(*) AS rows
FROM medical_checkups WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL SELECT 'blood_pressure_readings', 'checkup_id', checkup_id, count(*) FROM blood_pressure_readings
WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM medical_checkups WHERE checkup_id IS NOT NULL) GROUP BY checkup_id
UNION ALL SELECT 'blood_sugar_readings', 'checkup_id', checkup_id, count(*) FROM blood_sugar_readings
WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM medical_checkups WHERE checkup_id IS NOT NULL) GROUP BY checkup_id
UNION ALL SELECT 'cholesterol_readings', 'checkup_id', checkup_id, count(*) FROM cholesterol_readings
WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM medical_checkups WHERE checkup_id IS NOT NULL) GROUP BY checkup_id
UNION ALL SELECT 'sodium_readings', 'checkup_id', checkup_id, count(*) FROM sodium_readings
WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM medical_checkups WHERE checkup_id IS NOT NULL) GROUP BY checkup_id
