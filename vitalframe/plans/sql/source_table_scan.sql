-- Every row of the pressure table, repeats kept, in declared column order.
SELECT reading_id, checkup_id, systolic_pressure, diastolic_pressure, heart_rate, measurement_time, notes, created_at
FROM blood_pressure_readings
