-- Distinct values outside the accepted lists of the raw columns that declare one.
SELECT 'customers' AS table_name, 'gender' AS column_name, gender AS value, count(*) AS rows
FROM customers WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other', 'Prefer not to say')
GROUP BY gender
UNION ALL
SELECT 'blood_sugar_readings', 'measurement_type', measurement_type, count(*)
FROM blood_sugar_readings WHERE measurement_type IS NOT NULL
  AND measurement_type NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance')
GROUP BY measurement_type
