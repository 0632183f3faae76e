-- The stream sink holds the staged pressure rows.
SELECT * FROM stg_blood_pressure_readings
