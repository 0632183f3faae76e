-- Offered patient rows at or after the stored updated_at mark (or without one), merged by key.
WITH mark AS (SELECT max(updated_at) AS m FROM customers),
taken AS (
  SELECT * FROM customers_batch
  WHERE (SELECT m FROM mark) IS NULL OR updated_at IS NULL OR updated_at >= (SELECT m FROM mark)
), b AS (
  SELECT customer_id, first_name, last_name, email, date_of_birth, gender, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
        date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM taken) WHERE rn = 1
)
SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL SELECT * FROM b
