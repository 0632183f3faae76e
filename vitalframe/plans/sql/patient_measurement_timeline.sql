-- Every staged measurement, one row per measured quantity, with its patient and checkup.
WITH longs AS (
  SELECT checkup_id, reading_id, measurement_time, 'systolic_pressure' AS measure, CAST(systolic_pressure AS DOUBLE) AS value FROM stg_blood_pressure_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'diastolic_pressure', CAST(diastolic_pressure AS DOUBLE) FROM stg_blood_pressure_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'heart_rate', CAST(heart_rate AS DOUBLE) FROM stg_blood_pressure_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'glucose_level', CAST(glucose_level AS DOUBLE) FROM stg_blood_sugar_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'total_cholesterol', CAST(total_cholesterol AS DOUBLE) FROM stg_cholesterol_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'ldl_cholesterol', CAST(ldl_cholesterol AS DOUBLE) FROM stg_cholesterol_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'hdl_cholesterol', CAST(hdl_cholesterol AS DOUBLE) FROM stg_cholesterol_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'triglycerides', CAST(triglycerides AS DOUBLE) FROM stg_cholesterol_readings
  UNION ALL SELECT checkup_id, reading_id, measurement_time, 'sodium_level', CAST(sodium_level AS DOUBLE) FROM stg_sodium_readings
)
SELECT c.customer_id, l.checkup_id, c.checkup_date, l.reading_id, l.measure, l.value, l.measurement_time
FROM longs l JOIN stg_medical_checkups c ON c.checkup_id = l.checkup_id
