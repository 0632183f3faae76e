-- The 10,000 most recently created rows of each reading table, ties by reading_id.
WITH u AS (
  SELECT 'blood_pressure_readings' AS table_name, reading_id, checkup_id, created_at FROM blood_pressure_readings
  UNION ALL SELECT 'blood_sugar_readings', reading_id, checkup_id, created_at FROM blood_sugar_readings
  UNION ALL SELECT 'cholesterol_readings', reading_id, checkup_id, created_at FROM cholesterol_readings
  UNION ALL SELECT 'sodium_readings', reading_id, checkup_id, created_at FROM sodium_readings
), r AS (
  SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name
      ORDER BY created_at DESC NULLS LAST, reading_id) AS INTEGER) AS position, reading_id, checkup_id, created_at
  FROM u
)
SELECT * FROM r WHERE position <= 10000
