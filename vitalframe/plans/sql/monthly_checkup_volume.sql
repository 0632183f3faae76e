-- Staged checkups and distinct patients per month and checkup type.
SELECT CAST(date_trunc('month', checkup_date) AS DATE) AS month, checkup_type,
  count(*) AS checkups, count(DISTINCT customer_id) AS patients
FROM stg_medical_checkups GROUP BY 1, 2
