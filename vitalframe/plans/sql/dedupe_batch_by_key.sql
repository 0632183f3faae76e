-- The patient batch with one row per key: highest updated_at, then greatest remaining columns.
SELECT customer_id, first_name, last_name, email, date_of_birth, gender, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM customers_batch) WHERE rn = 1
