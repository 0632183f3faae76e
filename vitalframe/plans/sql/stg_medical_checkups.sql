-- Measurable checkups with BMI and its classes (classes on the unrounded BMI).
WITH ws AS (SELECT ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS s),
b AS (
  SELECT *, CAST(weight_kg AS DOUBLE) / pow(CAST(height_cm AS DOUBLE) / 100.0, 2) AS bv
  FROM medical_checkups WHERE height_cm > 0 AND weight_kg > 0
)
SELECT
  checkup_id, customer_id, checkup_date,
  coalesce(checkup_type, 'General') AS checkup_type,
  trim(notes, (SELECT s FROM ws)) AS notes,
  CAST(height_cm AS DECIMAL(5,2)) AS height_cm,
  CAST(weight_kg AS DECIMAL(5,2)) AS weight_kg,
  CAST(round(bv * 100) / 100 AS DECIMAL(5,2)) AS bmi,
  CASE WHEN bv < 18.5 THEN 'Underweight'
       WHEN bv BETWEEN 18.5 AND 24.9 THEN 'Normal weight'
       WHEN bv BETWEEN 25.0 AND 29.9 THEN 'Overweight'
       WHEN bv BETWEEN 30.0 AND 34.9 THEN 'Obesity Class I'
       WHEN bv BETWEEN 35.0 AND 39.9 THEN 'Obesity Class II'
       WHEN bv >= 40 THEN 'Obesity Class III'
       ELSE 'Unknown' END AS bmi_category,
  CASE WHEN bv < 18.5 THEN 'High'
       WHEN bv BETWEEN 18.5 AND 24.9 THEN 'Low'
       WHEN bv BETWEEN 25.0 AND 29.9 THEN 'Moderate'
       WHEN bv >= 30 THEN 'High'
       ELSE 'Unknown' END AS health_risk_level,
  created_at,
  current_timestamp AS dbt_updated_at
FROM b
