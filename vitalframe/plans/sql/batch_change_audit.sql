-- Per patient present in both the store and the collapsed batch, each column whose value changes.
WITH j AS (
  SELECT s.customer_id,
    s.first_name AS o1, b.first_name AS n1, s.last_name AS o2, b.last_name AS n2,
    s.email AS o3, b.email AS n3, s.date_of_birth AS o4, b.date_of_birth AS n4,
    s.gender AS o5, b.gender AS n5, s.created_at AS o6, b.created_at AS n6,
    s.updated_at AS o7, b.updated_at AS n7
  FROM customers s JOIN dedupe_batch_by_key b ON s.customer_id = b.customer_id
)
SELECT customer_id, 'first_name' AS column_name, o1 AS old_value, n1 AS new_value FROM j WHERE o1 IS DISTINCT FROM n1
UNION ALL SELECT customer_id, 'last_name', o2, n2 FROM j WHERE o2 IS DISTINCT FROM n2
UNION ALL SELECT customer_id, 'email', o3, n3 FROM j WHERE o3 IS DISTINCT FROM n3
UNION ALL SELECT customer_id, 'date_of_birth', strftime(o4, '%Y-%m-%d'), strftime(n4, '%Y-%m-%d') FROM j WHERE o4 IS DISTINCT FROM n4
UNION ALL SELECT customer_id, 'gender', o5, n5 FROM j WHERE o5 IS DISTINCT FROM n5
UNION ALL SELECT customer_id, 'created_at', strftime(o6, '%Y-%m-%d %H:%M:%S.%f'), strftime(n6, '%Y-%m-%d %H:%M:%S.%f') FROM j WHERE o6 IS DISTINCT FROM n6
UNION ALL SELECT customer_id, 'updated_at', strftime(o7, '%Y-%m-%d %H:%M:%S.%f'), strftime(n7, '%Y-%m-%d %H:%M:%S.%f') FROM j WHERE o7 IS DISTINCT FROM n7
