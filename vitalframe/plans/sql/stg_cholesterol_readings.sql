-- Complete lipid panels with categories, ratios, risk, advice, quality and fasting status.
WITH ws AS (SELECT ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS s),
r AS (
  SELECT *,
    CASE WHEN hdl_cholesterol > 0 THEN CAST(total_cholesterol AS DOUBLE) / CAST(hdl_cholesterol AS DOUBLE) END AS tq,
    CASE WHEN hdl_cholesterol > 0 THEN CAST(ldl_cholesterol AS DOUBLE) / CAST(hdl_cholesterol AS DOUBLE) END AS lq
  FROM cholesterol_readings
  WHERE total_cholesterol IS NOT NULL AND ldl_cholesterol IS NOT NULL
    AND hdl_cholesterol IS NOT NULL AND triglycerides IS NOT NULL
)
SELECT
  reading_id, checkup_id,
  CAST(total_cholesterol AS DECIMAL(6,2)) AS total_cholesterol,
  CAST(ldl_cholesterol AS DECIMAL(6,2)) AS ldl_cholesterol,
  CAST(hdl_cholesterol AS DECIMAL(6,2)) AS hdl_cholesterol,
  CAST(triglycerides AS DECIMAL(6,2)) AS triglycerides,
  fasting_hours, measurement_time,
  trim(notes, (SELECT s FROM ws)) AS notes,
  CASE WHEN total_cholesterol < 200 THEN 'Desirable'
       WHEN total_cholesterol BETWEEN 200 AND 239 THEN 'Borderline High'
       WHEN total_cholesterol >= 240 THEN 'High' ELSE 'Unknown' END AS total_cholesterol_category,
  CASE WHEN ldl_cholesterol < 100 THEN 'Optimal'
       WHEN ldl_cholesterol BETWEEN 100 AND 129 THEN 'Near Optimal'
       WHEN ldl_cholesterol BETWEEN 130 AND 159 THEN 'Borderline High'
       WHEN ldl_cholesterol BETWEEN 160 AND 189 THEN 'High'
       WHEN ldl_cholesterol >= 190 THEN 'Very High' ELSE 'Unknown' END AS ldl_cholesterol_category,
  CASE WHEN hdl_cholesterol < 40 THEN 'Low'
       WHEN hdl_cholesterol BETWEEN 40 AND 59 THEN 'Moderate'
       WHEN hdl_cholesterol >= 60 THEN 'High' ELSE 'Unknown' END AS hdl_cholesterol_category,
  CASE WHEN triglycerides < 150 THEN 'Normal'
       WHEN triglycerides BETWEEN 150 AND 199 THEN 'Borderline High'
       WHEN triglycerides BETWEEN 200 AND 499 THEN 'High'
       WHEN triglycerides >= 500 THEN 'Very High' ELSE 'Unknown' END AS triglycerides_category,
  CASE WHEN ldl_cholesterol >= 190 OR triglycerides >= 500 THEN 'Very High'
       WHEN ldl_cholesterol >= 160 OR (hdl_cholesterol < 40 AND triglycerides >= 200) THEN 'High'
       WHEN ldl_cholesterol >= 130 OR hdl_cholesterol < 40 OR triglycerides >= 150 THEN 'Moderate'
       WHEN ldl_cholesterol < 100 AND hdl_cholesterol >= 60 AND triglycerides < 150 THEN 'Low'
       ELSE 'Moderate' END AS cardiovascular_risk_level,
  coalesce(hdl_cholesterol < 40 AND triglycerides >= 150, false) AS metabolic_syndrome_indicator,
  CAST(round(tq * 100) / 100 AS DECIMAL(5,2)) AS total_hdl_ratio,
  CAST(round(lq * 100) / 100 AS DECIMAL(5,2)) AS ldl_hdl_ratio,
  CASE WHEN tq IS NULL THEN 'Unknown'
       WHEN tq < 3.5 THEN 'Low Risk'
       WHEN tq BETWEEN 3.5 AND 5.0 THEN 'Moderate Risk'
       WHEN tq > 5.0 THEN 'High Risk' ELSE 'Unknown' END AS ratio_risk_category,
  CASE WHEN ldl_cholesterol >= 190 THEN 'Statin Recommended'
       WHEN ldl_cholesterol >= 160 AND hdl_cholesterol < 40 THEN 'Consider Statin + Lifestyle'
       WHEN ldl_cholesterol >= 130 OR triglycerides >= 200 THEN 'Lifestyle Changes'
       WHEN ldl_cholesterol < 100 AND hdl_cholesterol >= 60 AND triglycerides < 150 THEN 'Continue Current Approach'
       ELSE 'Monitor' END AS treatment_recommendation,
  coalesce(total_cholesterol NOT BETWEEN 100 AND 500 OR ldl_cholesterol NOT BETWEEN 40 AND 400
    OR hdl_cholesterol NOT BETWEEN 20 AND 150 OR triglycerides NOT BETWEEN 30 AND 2000
    OR ldl_cholesterol + hdl_cholesterol > total_cholesterol, false) AS data_quality_flag,
  CASE WHEN fasting_hours IS NULL THEN 'Unknown Fasting Status'
       WHEN fasting_hours >= 9 THEN 'Adequate Fasting'
       WHEN fasting_hours >= 6 THEN 'Minimal Fasting'
       ELSE 'Insufficient Fasting' END AS fasting_status,
  created_at,
  current_timestamp AS dbt_updated_at
FROM r
