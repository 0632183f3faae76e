-- Stored patients not in the batch, plus the collapsed batch rows.
SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM dedupe_batch_by_key)
UNION ALL SELECT * FROM dedupe_batch_by_key
