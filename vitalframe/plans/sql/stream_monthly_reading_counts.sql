-- Reading counts per table and month of measurement, with late arrivals.
WITH u AS (
  SELECT 'blood_pressure_readings' AS reading_table, measurement_time, created_at FROM blood_pressure_readings
  UNION ALL SELECT 'blood_sugar_readings', measurement_time, created_at FROM blood_sugar_readings
  UNION ALL SELECT 'cholesterol_readings', measurement_time, created_at FROM cholesterol_readings
  UNION ALL SELECT 'sodium_readings', measurement_time, created_at FROM sodium_readings
)
SELECT reading_table, CAST(date_trunc('month', measurement_time) AS DATE) AS month, count(*) AS readings,
  count(*) FILTER (WHERE created_at > measurement_time + INTERVAL 1 DAY) AS late_readings
FROM u WHERE measurement_time IS NOT NULL GROUP BY 1, 2
