-- Sodium readings with categories, urgency, advice, deviations and quality flag.
WITH ws AS (SELECT ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS s)
SELECT
  reading_id, checkup_id,
  CAST(sodium_level AS DECIMAL(6,2)) AS sodium_level,
  coalesce(trim(test_type, (SELECT s FROM ws)), 'Standard') AS test_type,
  measurement_time,
  trim(notes, (SELECT s FROM ws)) AS notes,
  CASE WHEN sodium_level < 135 THEN 'Hyponatremia'
       WHEN sodium_level BETWEEN 135 AND 145 THEN 'Normal'
       WHEN sodium_level > 145 THEN 'Hypernatremia' ELSE 'Unknown' END AS sodium_category,
  CASE WHEN sodium_level < 125 THEN 'Severe Hyponatremia'
       WHEN sodium_level BETWEEN 125 AND 134 THEN 'Mild-Moderate Hyponatremia'
       WHEN sodium_level BETWEEN 135 AND 145 THEN 'Normal'
       WHEN sodium_level BETWEEN 146 AND 160 THEN 'Mild-Moderate Hypernatremia'
       WHEN sodium_level > 160 THEN 'Severe Hypernatremia' ELSE 'Unknown' END AS severity_category,
  CASE WHEN sodium_level < 120 OR sodium_level > 170 THEN 'Critical'
       WHEN sodium_level < 125 OR sodium_level > 160 THEN 'High'
       WHEN sodium_level < 130 OR sodium_level > 150 THEN 'Moderate'
       WHEN sodium_level BETWEEN 130 AND 150 THEN 'Low' ELSE 'Unknown' END AS clinical_risk_level,
  coalesce(sodium_level BETWEEN 135 AND 145, false) AS is_normal_range,
  CAST(CASE WHEN sodium_level < 135 THEN 135 - sodium_level
            WHEN sodium_level > 145 THEN sodium_level - 145 ELSE 0 END AS DECIMAL(7,2)) AS deviation_from_normal,
  CASE WHEN sodium_level < 120 OR sodium_level > 170 THEN 'Immediate Emergency Care'
       WHEN sodium_level < 125 OR sodium_level > 160 THEN 'Urgent Medical Attention'
       WHEN sodium_level < 130 THEN 'Prompt Medical Evaluation'
       WHEN sodium_level > 150 THEN 'Medical Evaluation Recommended'
       WHEN sodium_level BETWEEN 135 AND 145 THEN 'Routine Monitoring'
       ELSE 'Medical Review Recommended' END AS treatment_urgency,
  CASE WHEN sodium_level < 135 THEN 'Possible causes: Excessive water intake, SIADH, heart failure, kidney disease, medications'
       WHEN sodium_level > 145 THEN 'Possible causes: Dehydration, excessive salt intake, diabetes insipidus, kidney disease'
       ELSE 'Normal sodium balance' END AS potential_causes,
  CASE WHEN sodium_level < 125 OR sodium_level > 160 THEN 'Monitor every 2-4 hours until stable'
       WHEN sodium_level < 130 OR sodium_level > 150 THEN 'Monitor daily until normalized'
       WHEN sodium_level BETWEEN 130 AND 134 OR sodium_level BETWEEN 146 AND 150 THEN 'Monitor every 2-3 days'
       WHEN sodium_level BETWEEN 135 AND 145 THEN 'Routine monitoring as per schedule'
       ELSE 'Consult healthcare provider for monitoring frequency' END AS monitoring_recommendation,
  coalesce(sodium_level NOT BETWEEN 100 AND 200
    OR (test_type IS NOT NULL AND test_type NOT IN ('Standard', 'Basic Metabolic Panel',
        'Comprehensive Metabolic Panel', 'Electrolyte Panel')), false) AS data_quality_flag,
  CAST(abs(sodium_level - 140) AS DECIMAL(7,2)) AS distance_from_optimal,
  CASE WHEN sodium_level BETWEEN 135 AND 145 THEN CAST((sodium_level - 135) * 10 AS DECIMAL(5,2)) END AS normal_range_percentile,
  created_at,
  current_timestamp AS dbt_updated_at
FROM sodium_readings
WHERE sodium_level IS NOT NULL
