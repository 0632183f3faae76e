-- Per patient: reading kinds carried by the latest checkup, and checkups after each kind's latest reading.
WITH v AS (
  SELECT c.checkup_id, c.customer_id, c.checkup_date,
    EXISTS (SELECT 1 FROM stg_blood_pressure_readings r WHERE r.checkup_id = c.checkup_id) AS has_pressure,
    EXISTS (SELECT 1 FROM stg_blood_sugar_readings r WHERE r.checkup_id = c.checkup_id) AS has_glucose,
    EXISTS (SELECT 1 FROM stg_cholesterol_readings r WHERE r.checkup_id = c.checkup_id) AS has_cholesterol,
    EXISTS (SELECT 1 FROM stg_sodium_readings r WHERE r.checkup_id = c.checkup_id) AS has_sodium
  FROM stg_medical_checkups c WHERE c.customer_id IS NOT NULL
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY checkup_date DESC NULLS LAST, checkup_id DESC) AS rn FROM v) WHERE rn = 1
), k AS (
  SELECT customer_id,
    CASE WHEN bool_or(has_pressure) THEN max(checkup_date) FILTER (WHERE has_pressure) END AS dp,
    bool_or(has_pressure) AS mp,
    CASE WHEN bool_or(has_glucose) THEN max(checkup_date) FILTER (WHERE has_glucose) END AS dg,
    bool_or(has_glucose) AS mg,
    CASE WHEN bool_or(has_cholesterol) THEN max(checkup_date) FILTER (WHERE has_cholesterol) END AS dc,
    bool_or(has_cholesterol) AS mc,
    CASE WHEN bool_or(has_sodium) THEN max(checkup_date) FILTER (WHERE has_sodium) END AS ds,
    bool_or(has_sodium) AS ms
  FROM v GROUP BY customer_id
)
SELECT s.customer_id, l.checkup_id AS latest_checkup_id, l.checkup_date AS latest_checkup_date,
  l.has_pressure AS has_pressure_at_latest,
  CASE WHEN k.dp IS NOT NULL THEN (SELECT count(*) FROM v WHERE v.customer_id = s.customer_id AND v.checkup_date > k.dp) END AS pressure_checkups_since,
  l.has_glucose AS has_glucose_at_latest,
  CASE WHEN k.dg IS NOT NULL THEN (SELECT count(*) FROM v WHERE v.customer_id = s.customer_id AND v.checkup_date > k.dg) END AS glucose_checkups_since,
  l.has_cholesterol AS has_cholesterol_at_latest,
  CASE WHEN k.dc IS NOT NULL THEN (SELECT count(*) FROM v WHERE v.customer_id = s.customer_id AND v.checkup_date > k.dc) END AS cholesterol_checkups_since,
  l.has_sodium AS has_sodium_at_latest,
  CASE WHEN k.ds IS NOT NULL THEN (SELECT count(*) FROM v WHERE v.customer_id = s.customer_id AND v.checkup_date > k.ds) END AS sodium_checkups_since
FROM stg_customers s LEFT JOIN l ON l.customer_id = s.customer_id LEFT JOIN k ON k.customer_id = s.customer_id
