-- Complete glucose readings classified by their raw measurement type.
WITH ws AS (SELECT ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS s)
SELECT
  reading_id, checkup_id,
  CAST(glucose_level AS DECIMAL(6,2)) AS glucose_level,
  trim(lower(measurement_type), (SELECT s FROM ws)) AS measurement_type,
  measurement_time,
  trim(notes, (SELECT s FROM ws)) AS notes,
  CASE
    WHEN measurement_type = 'fasting' THEN
      CASE WHEN glucose_level < 70 THEN 'Hypoglycemia'
           WHEN glucose_level BETWEEN 70 AND 99 THEN 'Normal'
           WHEN glucose_level BETWEEN 100 AND 125 THEN 'Prediabetes'
           WHEN glucose_level >= 126 THEN 'Diabetes' ELSE 'Unknown' END
    WHEN measurement_type IN ('random', 'oral_glucose_tolerance') THEN
      CASE WHEN glucose_level < 70 THEN 'Hypoglycemia'
           WHEN glucose_level < 140 THEN 'Normal'
           WHEN glucose_level BETWEEN 140 AND 199 THEN 'Prediabetes'
           WHEN glucose_level >= 200 THEN 'Diabetes' ELSE 'Unknown' END
    WHEN measurement_type = 'post_meal' THEN
      CASE WHEN glucose_level < 70 THEN 'Hypoglycemia'
           WHEN glucose_level < 140 THEN 'Normal'
           WHEN glucose_level BETWEEN 140 AND 199 THEN 'Elevated'
           WHEN glucose_level >= 200 THEN 'High' ELSE 'Unknown' END
    ELSE 'Unknown'
  END AS glucose_category,
  CASE
    WHEN glucose_level < 54 THEN 'Critical Low'
    WHEN glucose_level < 70 THEN 'Low'
    WHEN measurement_type = 'fasting' AND glucose_level BETWEEN 70 AND 99 THEN 'Normal'
    WHEN measurement_type = 'fasting' AND glucose_level BETWEEN 100 AND 125 THEN 'Moderate'
    WHEN measurement_type = 'fasting' AND glucose_level >= 126 THEN 'High'
    WHEN measurement_type IN ('random', 'post_meal', 'oral_glucose_tolerance') AND glucose_level < 140 THEN 'Normal'
    WHEN measurement_type IN ('random', 'post_meal', 'oral_glucose_tolerance') AND glucose_level BETWEEN 140 AND 199 THEN 'Moderate'
    WHEN measurement_type IN ('random', 'post_meal', 'oral_glucose_tolerance') AND glucose_level >= 200 THEN 'High'
    WHEN glucose_level > 400 THEN 'Critical High'
    ELSE 'Unknown'
  END AS glucose_risk_level,
  coalesce((measurement_type = 'fasting' AND glucose_level BETWEEN 70 AND 99)
    OR (measurement_type IN ('random', 'post_meal', 'oral_glucose_tolerance') AND glucose_level < 140), false) AS is_normal_range,
  coalesce((measurement_type = 'fasting' AND glucose_level >= 126)
    OR (measurement_type IN ('random', 'oral_glucose_tolerance') AND glucose_level >= 200), false) AS indicates_diabetes,
  coalesce((measurement_type = 'fasting' AND glucose_level BETWEEN 100 AND 125)
    OR (measurement_type IN ('random', 'oral_glucose_tolerance') AND glucose_level BETWEEN 140 AND 199), false) AS indicates_prediabetes,
  coalesce(glucose_level < 20 OR glucose_level > 600
    OR measurement_type NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance'), false) AS data_quality_flag,
  created_at,
  current_timestamp AS dbt_updated_at
FROM blood_sugar_readings
WHERE glucose_level IS NOT NULL AND measurement_type IS NOT NULL
