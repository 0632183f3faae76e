-- Staged pressure readings per month of measurement and pressure category.
SELECT CAST(date_trunc('month', measurement_time) AS DATE) AS month, bp_category,
  count(*) AS readings, count(DISTINCT checkup_id) AS distinct_checkups
FROM stg_blood_pressure_readings GROUP BY 1, 2
