-- One alert per critical pressure or sodium reading, orphans included.
SELECT DISTINCT 'blood_pressure_readings' AS reading_table, reading_id, checkup_id, measurement_time,
  overall_cardiovascular_risk AS label
FROM stg_blood_pressure_readings WHERE overall_cardiovascular_risk = 'Critical'
UNION ALL
SELECT DISTINCT 'sodium_readings', reading_id, checkup_id, measurement_time, treatment_urgency
FROM stg_sodium_readings WHERE clinical_risk_level = 'Critical'
