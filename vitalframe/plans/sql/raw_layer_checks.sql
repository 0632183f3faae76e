-- The 47 raw-layer checks with failure counts and verdicts.
WITH decl(table_name, column_name, check_name) AS (
  VALUES ('customers', 'customer_id', 'unique'), ('customers', 'email', 'unique'),
         ('medical_checkups', 'checkup_id', 'unique'), ('blood_pressure_readings', 'reading_id', 'unique'),
         ('blood_sugar_readings', 'reading_id', 'unique'), ('cholesterol_readings', 'reading_id', 'unique'),
         ('sodium_readings', 'reading_id', 'unique'),
         ('customers', 'gender', 'accepted_values'), ('blood_sugar_readings', 'measurement_type', 'accepted_values'),
         ('medical_checkups', 'customer_id', 'relationships'),
         ('blood_pressure_readings', 'checkup_id', 'relationships'),
         ('blood_sugar_readings', 'checkup_id', 'relationships'),
         ('cholesterol_readings', 'checkup_id', 'relationships'),
         ('sodium_readings', 'checkup_id', 'relationships')
), found AS (
  SELECT table_name, column_name, 'unique' AS check_name, count(*) AS failures FROM check_unique GROUP BY 1, 2
  UNION ALL SELECT table_name, column_name, 'accepted_values', count(*) FROM check_accepted_values GROUP BY 1, 2
  UNION ALL SELECT table_name, column_name, 'relationships', sum(rows) FROM check_relationships GROUP BY 1, 2
), keyed AS (
  SELECT d.table_name, d.column_name, d.check_name, CAST(coalesce(f.failures, 0) AS BIGINT) AS failures
  FROM decl d LEFT JOIN found f USING (table_name, column_name, check_name)
  UNION ALL
  SELECT table_name, column_name, 'not_null', failing_rows FROM check_not_null
)
SELECT 'raw' AS layer, table_name, column_name, check_name, failures, failures = 0 AS passed FROM keyed
