-- Per patient, BMI at the first and latest staged checkup (ties: smallest / largest checkup_id).
WITH v AS (SELECT * FROM stg_medical_checkups WHERE customer_id IS NOT NULL AND checkup_date IS NOT NULL),
f AS (SELECT customer_id, checkup_date, bmi FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY checkup_date, checkup_id) rn FROM v) WHERE rn = 1),
l AS (SELECT customer_id, checkup_date, bmi FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY checkup_date DESC, checkup_id DESC) rn FROM v) WHERE rn = 1)
SELECT f.customer_id, f.checkup_date AS first_checkup_date, l.checkup_date AS latest_checkup_date,
  f.bmi AS first_bmi, l.bmi AS latest_bmi, CAST(l.bmi - f.bmi AS DECIMAL(6,2)) AS bmi_change
FROM f JOIN l ON f.customer_id = l.customer_id
