-- The 5,000 most recent checkups from 2020 on, newest first, ties by checkup_id.
SELECT CAST(row_number() OVER (ORDER BY checkup_date DESC NULLS LAST, checkup_id) AS INTEGER) AS position, *
FROM medical_checkups WHERE checkup_date >= TIMESTAMP '2020-01-01 00:00:00'
ORDER BY checkup_date DESC NULLS LAST, checkup_id LIMIT 5000
