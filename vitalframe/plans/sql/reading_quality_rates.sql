-- Per reading table: staged rows, quality-flagged rows and share, rows removed by staging.
WITH t AS (
  SELECT 'blood_pressure_readings' AS table_name, (SELECT count(*) FROM stg_blood_pressure_readings) AS staged_rows,
    (SELECT count(*) FROM stg_blood_pressure_readings WHERE data_quality_flag) AS flagged_rows,
    (SELECT count(*) FROM blood_pressure_readings) AS raw_rows
  UNION ALL SELECT 'blood_sugar_readings', (SELECT count(*) FROM stg_blood_sugar_readings),
    (SELECT count(*) FROM stg_blood_sugar_readings WHERE data_quality_flag), (SELECT count(*) FROM blood_sugar_readings)
  UNION ALL SELECT 'cholesterol_readings', (SELECT count(*) FROM stg_cholesterol_readings),
    (SELECT count(*) FROM stg_cholesterol_readings WHERE data_quality_flag), (SELECT count(*) FROM cholesterol_readings)
  UNION ALL SELECT 'sodium_readings', (SELECT count(*) FROM stg_sodium_readings),
    (SELECT count(*) FROM stg_sodium_readings WHERE data_quality_flag), (SELECT count(*) FROM sodium_readings)
)
SELECT table_name, staged_rows, flagged_rows,
  CASE WHEN staged_rows > 0 THEN CAST(flagged_rows AS DOUBLE) / staged_rows END AS flagged_share,
  raw_rows - staged_rows AS dropped_rows
FROM t
