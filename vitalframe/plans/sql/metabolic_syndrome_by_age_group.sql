-- Per age group: tested patients and those with any metabolic syndrome indicator.
WITH p AS (
  SELECT c.customer_id, max(CASE WHEN r.metabolic_syndrome_indicator THEN 1 ELSE 0 END) AS ind
  FROM stg_cholesterol_readings r JOIN stg_medical_checkups c ON c.checkup_id = r.checkup_id
  GROUP BY c.customer_id
)
SELECT s.age_group, count(*) AS tested_patients, count(*) FILTER (WHERE ind = 1) AS indicated_patients,
  CAST(count(*) FILTER (WHERE ind = 1) AS DOUBLE) / count(*) AS share
FROM p JOIN stg_customers s ON s.customer_id = p.customer_id
GROUP BY s.age_group
