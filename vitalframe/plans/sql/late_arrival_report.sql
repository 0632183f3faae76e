-- How late rows reach the source: created_at against the event time, per table.
WITH e AS (
  SELECT 'medical_checkups' AS table_name, checkup_date AS ev, created_at FROM medical_checkups
  UNION ALL SELECT 'blood_pressure_readings', measurement_time, created_at FROM blood_pressure_readings
  UNION ALL SELECT 'blood_sugar_readings', measurement_time, created_at FROM blood_sugar_readings
  UNION ALL SELECT 'cholesterol_readings', measurement_time, created_at FROM cholesterol_readings
  UNION ALL SELECT 'sodium_readings', measurement_time, created_at FROM sodium_readings
), d AS (
  SELECT table_name, epoch_us(created_at) - epoch_us(ev) AS us FROM e
  WHERE created_at IS NOT NULL AND ev IS NOT NULL
)
SELECT table_name, count(*) AS rows_compared,
  count(*) FILTER (WHERE us > 86400000000) AS late_rows,
  count(*) FILTER (WHERE us < 0) AS early_rows,
  CAST(max(floor(us / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM d GROUP BY table_name
