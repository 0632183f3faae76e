-- Readings whose checkup is not staged, by reason (missing, or filtered out by staging).
WITH r AS (
  SELECT 'blood_pressure_readings' AS table_name, reading_id, checkup_id FROM blood_pressure_readings
  UNION ALL SELECT 'blood_sugar_readings', reading_id, checkup_id FROM blood_sugar_readings
  UNION ALL SELECT 'cholesterol_readings', reading_id, checkup_id FROM cholesterol_readings
  UNION ALL SELECT 'sodium_readings', reading_id, checkup_id FROM sodium_readings
), o AS (
  SELECT table_name, reading_id,
    CASE WHEN checkup_id IN (SELECT checkup_id FROM medical_checkups WHERE checkup_id IS NOT NULL)
         THEN 'checkup_filtered' ELSE 'missing_checkup' END AS reason
  FROM r WHERE checkup_id IS NULL OR checkup_id NOT IN (SELECT checkup_id FROM stg_medical_checkups)
)
SELECT table_name, reason, count(*) AS rows, count(DISTINCT reading_id) AS distinct_readings
FROM o GROUP BY table_name, reason
