-- Streamed patient changes applied by key end as one merge of the whole batch.
SELECT * FROM merge_customers_batch
