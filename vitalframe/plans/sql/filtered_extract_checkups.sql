-- Checkups from 2020-01-01 on (the default source predicate).
SELECT * FROM medical_checkups WHERE checkup_date >= TIMESTAMP '2020-01-01 00:00:00'
