-- Patients with trimmed names, lower-cased trimmed email, age and age group.
WITH ws AS (SELECT ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS s)
SELECT
  customer_id,
  trim(first_name, (SELECT s FROM ws)) AS first_name,
  trim(last_name, (SELECT s FROM ws)) AS last_name,
  trim(lower(email), (SELECT s FROM ws)) AS email,
  date_of_birth,
  gender,
  CAST(year(current_date) - year(date_of_birth) AS BIGINT) AS age_years,
  CASE
    WHEN year(current_date) - year(date_of_birth) < 18 THEN 'Minor'
    WHEN year(current_date) - year(date_of_birth) BETWEEN 18 AND 34 THEN 'Young Adult'
    WHEN year(current_date) - year(date_of_birth) BETWEEN 35 AND 54 THEN 'Middle Age'
    WHEN year(current_date) - year(date_of_birth) BETWEEN 55 AND 64 THEN 'Pre-Senior'
    WHEN year(current_date) - year(date_of_birth) >= 65 THEN 'Senior'
    ELSE 'Unknown'
  END AS age_group,
  created_at,
  updated_at,
  current_timestamp AS dbt_updated_at
FROM customers
