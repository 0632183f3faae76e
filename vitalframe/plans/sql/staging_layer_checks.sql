-- The 84 staging-layer checks with failure counts and verdicts.
WITH nn AS (
  SELECT 'stg_customers' AS table_name, column_name, failures FROM (
    SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE first_name IS NULL) AS first_name,
      count(*) FILTER (WHERE last_name IS NULL) AS last_name, count(*) FILTER (WHERE email IS NULL) AS email,
      count(*) FILTER (WHERE date_of_birth IS NULL) AS date_of_birth, count(*) FILTER (WHERE gender IS NULL) AS gender,
      count(*) FILTER (WHERE age_years IS NULL) AS age_years, count(*) FILTER (WHERE age_group IS NULL) AS age_group
    FROM stg_customers) UNPIVOT (failures FOR column_name IN (customer_id, first_name, last_name, email,
      date_of_birth, gender, age_years, age_group))
  UNION ALL
  SELECT 'stg_medical_checkups', column_name, failures FROM (
    SELECT count(*) FILTER (WHERE checkup_id IS NULL) AS checkup_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
      count(*) FILTER (WHERE height_cm IS NULL) AS height_cm, count(*) FILTER (WHERE weight_kg IS NULL) AS weight_kg,
      count(*) FILTER (WHERE bmi IS NULL) AS bmi, count(*) FILTER (WHERE bmi_category IS NULL) AS bmi_category,
      count(*) FILTER (WHERE health_risk_level IS NULL) AS health_risk_level
    FROM stg_medical_checkups) UNPIVOT (failures FOR column_name IN (checkup_id, customer_id, height_cm, weight_kg,
      bmi, bmi_category, health_risk_level))
  UNION ALL
  SELECT 'stg_blood_pressure_readings', column_name, failures FROM (
    SELECT count(*) FILTER (WHERE reading_id IS NULL) AS reading_id, count(*) FILTER (WHERE checkup_id IS NULL) AS checkup_id,
      count(*) FILTER (WHERE bp_category IS NULL) AS bp_category, count(*) FILTER (WHERE bp_risk_level IS NULL) AS bp_risk_level,
      count(*) FILTER (WHERE heart_rate_category IS NULL) AS heart_rate_category,
      count(*) FILTER (WHERE overall_cardiovascular_risk IS NULL) AS overall_cardiovascular_risk,
      count(*) FILTER (WHERE data_quality_flag IS NULL) AS data_quality_flag
    FROM stg_blood_pressure_readings) UNPIVOT (failures FOR column_name IN (reading_id, checkup_id, bp_category,
      bp_risk_level, heart_rate_category, overall_cardiovascular_risk, data_quality_flag))
  UNION ALL
  SELECT 'stg_blood_sugar_readings', column_name, failures FROM (
    SELECT count(*) FILTER (WHERE reading_id IS NULL) AS reading_id, count(*) FILTER (WHERE checkup_id IS NULL) AS checkup_id,
      count(*) FILTER (WHERE measurement_type IS NULL) AS measurement_type,
      count(*) FILTER (WHERE glucose_category IS NULL) AS glucose_category,
      count(*) FILTER (WHERE glucose_risk_level IS NULL) AS glucose_risk_level,
      count(*) FILTER (WHERE is_normal_range IS NULL) AS is_normal_range,
      count(*) FILTER (WHERE indicates_diabetes IS NULL) AS indicates_diabetes,
      count(*) FILTER (WHERE indicates_prediabetes IS NULL) AS indicates_prediabetes
    FROM stg_blood_sugar_readings) UNPIVOT (failures FOR column_name IN (reading_id, checkup_id, measurement_type,
      glucose_category, glucose_risk_level, is_normal_range, indicates_diabetes, indicates_prediabetes))
  UNION ALL
  SELECT 'stg_cholesterol_readings', column_name, failures FROM (
    SELECT count(*) FILTER (WHERE reading_id IS NULL) AS reading_id, count(*) FILTER (WHERE checkup_id IS NULL) AS checkup_id,
      count(*) FILTER (WHERE total_cholesterol_category IS NULL) AS total_cholesterol_category,
      count(*) FILTER (WHERE ldl_cholesterol_category IS NULL) AS ldl_cholesterol_category,
      count(*) FILTER (WHERE hdl_cholesterol_category IS NULL) AS hdl_cholesterol_category,
      count(*) FILTER (WHERE triglycerides_category IS NULL) AS triglycerides_category,
      count(*) FILTER (WHERE cardiovascular_risk_level IS NULL) AS cardiovascular_risk_level,
      count(*) FILTER (WHERE treatment_recommendation IS NULL) AS treatment_recommendation
    FROM stg_cholesterol_readings) UNPIVOT (failures FOR column_name IN (reading_id, checkup_id,
      total_cholesterol_category, ldl_cholesterol_category, hdl_cholesterol_category, triglycerides_category,
      cardiovascular_risk_level, treatment_recommendation))
  UNION ALL
  SELECT 'stg_sodium_readings', column_name, failures FROM (
    SELECT count(*) FILTER (WHERE reading_id IS NULL) AS reading_id, count(*) FILTER (WHERE checkup_id IS NULL) AS checkup_id,
      count(*) FILTER (WHERE sodium_level IS NULL) AS sodium_level,
      count(*) FILTER (WHERE sodium_category IS NULL) AS sodium_category,
      count(*) FILTER (WHERE severity_category IS NULL) AS severity_category,
      count(*) FILTER (WHERE clinical_risk_level IS NULL) AS clinical_risk_level,
      count(*) FILTER (WHERE is_normal_range IS NULL) AS is_normal_range,
      count(*) FILTER (WHERE treatment_urgency IS NULL) AS treatment_urgency
    FROM stg_sodium_readings) UNPIVOT (failures FOR column_name IN (reading_id, checkup_id, sodium_level,
      sodium_category, severity_category, clinical_risk_level, is_normal_range, treatment_urgency))
), uq AS (
  SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name,
    (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_customers', 'email',
    (SELECT count(*) FROM (SELECT email FROM stg_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_medical_checkups', 'checkup_id',
    (SELECT count(*) FROM (SELECT checkup_id FROM stg_medical_checkups WHERE checkup_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_blood_pressure_readings', 'reading_id',
    (SELECT count(*) FROM (SELECT reading_id FROM stg_blood_pressure_readings WHERE reading_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_blood_sugar_readings', 'reading_id',
    (SELECT count(*) FROM (SELECT reading_id FROM stg_blood_sugar_readings WHERE reading_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_cholesterol_readings', 'reading_id',
    (SELECT count(*) FROM (SELECT reading_id FROM stg_cholesterol_readings WHERE reading_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_sodium_readings', 'reading_id',
    (SELECT count(*) FROM (SELECT reading_id FROM stg_sodium_readings WHERE reading_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
), rel AS (
  SELECT 'stg_medical_checkups' AS table_name, 'customer_id' AS column_name,
    (SELECT count(*) FROM stg_medical_checkups WHERE customer_id IS NOT NULL
       AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)) AS failures
  UNION ALL SELECT 'stg_blood_pressure_readings', 'checkup_id', (SELECT count(*) FROM stg_blood_pressure_readings
    WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM stg_medical_checkups WHERE checkup_id IS NOT NULL))
  UNION ALL SELECT 'stg_blood_sugar_readings', 'checkup_id', (SELECT count(*) FROM stg_blood_sugar_readings
    WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM stg_medical_checkups WHERE checkup_id IS NOT NULL))
  UNION ALL SELECT 'stg_cholesterol_readings', 'checkup_id', (SELECT count(*) FROM stg_cholesterol_readings
    WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM stg_medical_checkups WHERE checkup_id IS NOT NULL))
  UNION ALL SELECT 'stg_sodium_readings', 'checkup_id', (SELECT count(*) FROM stg_sodium_readings
    WHERE checkup_id IS NOT NULL AND checkup_id NOT IN (SELECT checkup_id FROM stg_medical_checkups WHERE checkup_id IS NOT NULL))
), acc AS (
  SELECT 'stg_customers' AS table_name, 'gender' AS column_name, (SELECT count(DISTINCT gender) FROM stg_customers
    WHERE gender NOT IN ('Male', 'Female', 'Other', 'Prefer not to say')) AS failures
  UNION ALL SELECT 'stg_customers', 'age_group', (SELECT count(DISTINCT age_group) FROM stg_customers
    WHERE age_group NOT IN ('Minor', 'Young Adult', 'Middle Age', 'Pre-Senior', 'Senior', 'Unknown'))
  UNION ALL SELECT 'stg_medical_checkups', 'bmi_category', (SELECT count(DISTINCT bmi_category) FROM stg_medical_checkups
    WHERE bmi_category NOT IN ('Underweight', 'Normal weight', 'Overweight', 'Obesity Class I', 'Obesity Class II', 'Obesity Class III', 'Unknown'))
  UNION ALL SELECT 'stg_medical_checkups', 'health_risk_level', (SELECT count(DISTINCT health_risk_level) FROM stg_medical_checkups
    WHERE health_risk_level NOT IN ('High', 'Low', 'Moderate', 'Unknown'))
  UNION ALL SELECT 'stg_blood_pressure_readings', 'bp_category', (SELECT count(DISTINCT bp_category) FROM stg_blood_pressure_readings
    WHERE bp_category NOT IN ('Normal', 'Elevated', 'High Blood Pressure Stage 1', 'High Blood Pressure Stage 2', 'Hypertensive Crisis', 'Unknown'))
  UNION ALL SELECT 'stg_blood_pressure_readings', 'bp_risk_level', (SELECT count(DISTINCT bp_risk_level) FROM stg_blood_pressure_readings
    WHERE bp_risk_level NOT IN ('Low', 'Low-Moderate', 'Moderate', 'High', 'Critical', 'Unknown'))
  UNION ALL SELECT 'stg_blood_pressure_readings', 'heart_rate_category', (SELECT count(DISTINCT heart_rate_category) FROM stg_blood_pressure_readings
    WHERE heart_rate_category NOT IN ('Bradycardia', 'Normal', 'Tachycardia', 'Unknown'))
  UNION ALL SELECT 'stg_blood_pressure_readings', 'overall_cardiovascular_risk', (SELECT count(DISTINCT overall_cardiovascular_risk)
    FROM stg_blood_pressure_readings WHERE overall_cardiovascular_risk NOT IN ('Critical', 'High', 'Moderate', 'Low-Moderate', 'Low', 'Unknown'))
  UNION ALL SELECT 'stg_blood_sugar_readings', 'glucose_category', (SELECT count(DISTINCT glucose_category) FROM stg_blood_sugar_readings
    WHERE glucose_category NOT IN ('Hypoglycemia', 'Normal', 'Prediabetes', 'Diabetes', 'Elevated', 'High', 'Unknown'))
  UNION ALL SELECT 'stg_blood_sugar_readings', 'glucose_risk_level', (SELECT count(DISTINCT glucose_risk_level) FROM stg_blood_sugar_readings
    WHERE glucose_risk_level NOT IN ('Critical Low', 'Low', 'Normal', 'Moderate', 'High', 'Critical High', 'Unknown'))
  UNION ALL SELECT 'stg_blood_sugar_readings', 'measurement_type', (SELECT count(DISTINCT measurement_type) FROM stg_blood_sugar_readings
    WHERE measurement_type NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance'))
  UNION ALL SELECT 'stg_cholesterol_readings', 'total_cholesterol_category', (SELECT count(DISTINCT total_cholesterol_category)
    FROM stg_cholesterol_readings WHERE total_cholesterol_category NOT IN ('Desirable', 'Borderline High', 'High', 'Unknown'))
  UNION ALL SELECT 'stg_cholesterol_readings', 'ldl_cholesterol_category', (SELECT count(DISTINCT ldl_cholesterol_category)
    FROM stg_cholesterol_readings WHERE ldl_cholesterol_category NOT IN ('Optimal', 'Near Optimal', 'Borderline High', 'High', 'Very High', 'Unknown'))
  UNION ALL SELECT 'stg_cholesterol_readings', 'hdl_cholesterol_category', (SELECT count(DISTINCT hdl_cholesterol_category)
    FROM stg_cholesterol_readings WHERE hdl_cholesterol_category NOT IN ('Low', 'Moderate', 'High', 'Unknown'))
  UNION ALL SELECT 'stg_cholesterol_readings', 'triglycerides_category', (SELECT count(DISTINCT triglycerides_category)
    FROM stg_cholesterol_readings WHERE triglycerides_category NOT IN ('Normal', 'Borderline High', 'High', 'Very High', 'Unknown'))
  UNION ALL SELECT 'stg_cholesterol_readings', 'cardiovascular_risk_level', (SELECT count(DISTINCT cardiovascular_risk_level)
    FROM stg_cholesterol_readings WHERE cardiovascular_risk_level NOT IN ('Very High', 'High', 'Moderate', 'Low'))
  UNION ALL SELECT 'stg_cholesterol_readings', 'treatment_recommendation', (SELECT count(DISTINCT treatment_recommendation)
    FROM stg_cholesterol_readings WHERE treatment_recommendation NOT IN ('Statin Recommended', 'Consider Statin + Lifestyle',
      'Lifestyle Changes', 'Continue Current Approach', 'Monitor'))
  UNION ALL SELECT 'stg_sodium_readings', 'sodium_category', (SELECT count(DISTINCT sodium_category) FROM stg_sodium_readings
    WHERE sodium_category NOT IN ('Hyponatremia', 'Normal', 'Hypernatremia', 'Unknown'))
  UNION ALL SELECT 'stg_sodium_readings', 'severity_category', (SELECT count(DISTINCT severity_category) FROM stg_sodium_readings
    WHERE severity_category NOT IN ('Severe Hyponatremia', 'Mild-Moderate Hyponatremia', 'Normal', 'Mild-Moderate Hypernatremia',
      'Severe Hypernatremia', 'Unknown'))
  UNION ALL SELECT 'stg_sodium_readings', 'clinical_risk_level', (SELECT count(DISTINCT clinical_risk_level) FROM stg_sodium_readings
    WHERE clinical_risk_level NOT IN ('Critical', 'High', 'Moderate', 'Low', 'Unknown'))
), rng AS (
  SELECT table_name, column_name, failing_rows AS failures FROM check_range
), allc AS (
  SELECT table_name, column_name, 'not_null' AS check_name, failures FROM nn
  UNION ALL SELECT table_name, column_name, 'unique', failures FROM uq
  UNION ALL SELECT table_name, column_name, 'relationships', failures FROM rel
  UNION ALL SELECT table_name, column_name, 'accepted_values', failures FROM acc
  UNION ALL SELECT table_name, column_name, 'range', failures FROM rng
)
SELECT 'staging' AS layer, table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
  failures = 0 AS passed
FROM allc
