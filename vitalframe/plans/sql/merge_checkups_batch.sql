-- Stored checkups not in the batch, plus the batch collapsed to one row per checkup_id.
WITH b AS (
  SELECT checkup_id, customer_id, checkup_date, checkup_type, height_cm, weight_kg, notes, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY checkup_id ORDER BY checkup_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, checkup_type DESC NULLS LAST, height_cm DESC NULLS LAST,
        weight_kg DESC NULLS LAST, notes DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM medical_checkups_batch) WHERE rn = 1
)
SELECT * FROM medical_checkups WHERE checkup_id NOT IN (SELECT checkup_id FROM b)
UNION ALL SELECT * FROM b
