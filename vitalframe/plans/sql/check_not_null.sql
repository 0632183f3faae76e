-- NULL counts of the 33 raw columns declared not-null.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failing_rows FROM customers
UNION ALL SELECT 'customers', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM customers
UNION ALL SELECT 'customers', 'date_of_birth', count(*) FILTER (WHERE date_of_birth IS NULL) FROM customers
UNION ALL SELECT 'customers', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM customers
UNION ALL SELECT 'medical_checkups', 'checkup_id', count(*) FILTER (WHERE checkup_id IS NULL) FROM medical_checkups
UNION ALL SELECT 'medical_checkups', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM medical_checkups
UNION ALL SELECT 'medical_checkups', 'checkup_date', count(*) FILTER (WHERE checkup_date IS NULL) FROM medical_checkups
UNION ALL SELECT 'medical_checkups', 'height_cm', count(*) FILTER (WHERE height_cm IS NULL) FROM medical_checkups
UNION ALL SELECT 'medical_checkups', 'weight_kg', count(*) FILTER (WHERE weight_kg IS NULL) FROM medical_checkups
UNION ALL SELECT 'blood_pressure_readings', 'reading_id', count(*) FILTER (WHERE reading_id IS NULL) FROM blood_pressure_readings
UNION ALL SELECT 'blood_pressure_readings', 'checkup_id', count(*) FILTER (WHERE checkup_id IS NULL) FROM blood_pressure_readings
UNION ALL SELECT 'blood_pressure_readings', 'systolic_pressure', count(*) FILTER (WHERE systolic_pressure IS NULL) FROM blood_pressure_readings
UNION ALL SELECT 'blood_pressure_readings', 'diastolic_pressure', count(*) FILTER (WHERE diastolic_pressure IS NULL) FROM blood_pressure_readings
UNION ALL SELECT 'blood_pressure_readings', 'heart_rate', count(*) FILTER (WHERE heart_rate IS NULL) FROM blood_pressure_readings
UNION ALL SELECT 'blood_pressure_readings', 'measurement_time', count(*) FILTER (WHERE measurement_time IS NULL) FROM blood_pressure_readings
UNION ALL SELECT 'blood_sugar_readings', 'reading_id', count(*) FILTER (WHERE reading_id IS NULL) FROM blood_sugar_readings
UNION ALL SELECT 'blood_sugar_readings', 'checkup_id', count(*) FILTER (WHERE checkup_id IS NULL) FROM blood_sugar_readings
UNION ALL SELECT 'blood_sugar_readings', 'glucose_level', count(*) FILTER (WHERE glucose_level IS NULL) FROM blood_sugar_readings
UNION ALL SELECT 'blood_sugar_readings', 'measurement_type', count(*) FILTER (WHERE measurement_type IS NULL) FROM blood_sugar_readings
UNION ALL SELECT 'blood_sugar_readings', 'measurement_time', count(*) FILTER (WHERE measurement_time IS NULL) FROM blood_sugar_readings
UNION ALL SELECT 'cholesterol_readings', 'reading_id', count(*) FILTER (WHERE reading_id IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'cholesterol_readings', 'checkup_id', count(*) FILTER (WHERE checkup_id IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'cholesterol_readings', 'total_cholesterol', count(*) FILTER (WHERE total_cholesterol IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'cholesterol_readings', 'ldl_cholesterol', count(*) FILTER (WHERE ldl_cholesterol IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'cholesterol_readings', 'hdl_cholesterol', count(*) FILTER (WHERE hdl_cholesterol IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'cholesterol_readings', 'triglycerides', count(*) FILTER (WHERE triglycerides IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'cholesterol_readings', 'measurement_time', count(*) FILTER (WHERE measurement_time IS NULL) FROM cholesterol_readings
UNION ALL SELECT 'sodium_readings', 'reading_id', count(*) FILTER (WHERE reading_id IS NULL) FROM sodium_readings
UNION ALL SELECT 'sodium_readings', 'checkup_id', count(*) FILTER (WHERE checkup_id IS NULL) FROM sodium_readings
UNION ALL SELECT 'sodium_readings', 'sodium_level', count(*) FILTER (WHERE sodium_level IS NULL) FROM sodium_readings
UNION ALL SELECT 'sodium_readings', 'measurement_time', count(*) FILTER (WHERE measurement_time IS NULL) FROM sodium_readings
