-- Complete pressure readings with pressure stage, heart-rate class, overall risk, quality flag.
WITH ws AS (SELECT ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS s)
SELECT
  reading_id, checkup_id,
  CAST(systolic_pressure AS INTEGER) AS systolic_pressure,
  CAST(diastolic_pressure AS INTEGER) AS diastolic_pressure,
  CAST(heart_rate AS INTEGER) AS heart_rate,
  measurement_time,
  trim(notes, (SELECT s FROM ws)) AS notes,
  CASE WHEN systolic_pressure < 120 AND diastolic_pressure < 80 THEN 'Normal'
       WHEN systolic_pressure BETWEEN 120 AND 129 AND diastolic_pressure < 80 THEN 'Elevated'
       WHEN systolic_pressure BETWEEN 130 AND 139 OR diastolic_pressure BETWEEN 80 AND 89 THEN 'High Blood Pressure Stage 1'
       WHEN systolic_pressure BETWEEN 140 AND 179 OR diastolic_pressure BETWEEN 90 AND 119 THEN 'High Blood Pressure Stage 2'
       WHEN systolic_pressure >= 180 OR diastolic_pressure >= 120 THEN 'Hypertensive Crisis'
       ELSE 'Unknown' END AS bp_category,
  CASE WHEN systolic_pressure < 120 AND diastolic_pressure < 80 THEN 'Low'
       WHEN systolic_pressure BETWEEN 120 AND 129 AND diastolic_pressure < 80 THEN 'Low-Moderate'
       WHEN systolic_pressure BETWEEN 130 AND 139 OR diastolic_pressure BETWEEN 80 AND 89 THEN 'Moderate'
       WHEN systolic_pressure BETWEEN 140 AND 179 OR diastolic_pressure BETWEEN 90 AND 119 THEN 'High'
       WHEN systolic_pressure >= 180 OR diastolic_pressure >= 120 THEN 'Critical'
       ELSE 'Unknown' END AS bp_risk_level,
  CASE WHEN heart_rate < 60 THEN 'Bradycardia'
       WHEN heart_rate BETWEEN 60 AND 100 THEN 'Normal'
       WHEN heart_rate > 100 THEN 'Tachycardia'
       ELSE 'Unknown' END AS heart_rate_category,
  CASE WHEN systolic_pressure >= 180 OR diastolic_pressure >= 120 OR heart_rate > 120 THEN 'Critical'
       WHEN systolic_pressure >= 140 OR diastolic_pressure >= 90 OR heart_rate < 50 OR heart_rate > 110 THEN 'High'
       WHEN systolic_pressure >= 130 OR diastolic_pressure >= 80 OR heart_rate < 55 OR heart_rate > 105 THEN 'Moderate'
       WHEN (systolic_pressure >= 120 AND diastolic_pressure < 80) OR heart_rate < 60 OR heart_rate > 100 THEN 'Low-Moderate'
       WHEN systolic_pressure < 120 AND diastolic_pressure < 80 AND heart_rate BETWEEN 60 AND 100 THEN 'Low'
       ELSE 'Unknown' END AS overall_cardiovascular_risk,
  CASE WHEN systolic_pressure <= diastolic_pressure OR systolic_pressure > 300 OR diastolic_pressure > 200
         OR systolic_pressure < 70 OR diastolic_pressure < 40 OR heart_rate < 30 OR heart_rate > 250
       THEN true ELSE false END AS data_quality_flag,
  created_at,
  current_timestamp AS dbt_updated_at
FROM blood_pressure_readings
WHERE systolic_pressure IS NOT NULL AND diastolic_pressure IS NOT NULL AND heart_rate IS NOT NULL
