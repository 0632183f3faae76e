-- Distinct sodium readings at critical or high risk with urgency and patient.
SELECT DISTINCT r.reading_id, c.customer_id, c.checkup_date, r.sodium_level, r.clinical_risk_level,
  r.treatment_urgency, r.monitoring_recommendation
FROM stg_sodium_readings r JOIN stg_medical_checkups c ON c.checkup_id = r.checkup_id
WHERE r.clinical_risk_level IN ('Critical', 'High')
