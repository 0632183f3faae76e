-- One glucose row per reading_id (copies are identical).
SELECT DISTINCT * FROM blood_sugar_readings
