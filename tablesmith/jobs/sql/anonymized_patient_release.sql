-- Latest registration per patient, in groups of at least five by age band, gender and insurance.
WITH latest AS (
    SELECT * FROM patient_records
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY registered_at DESC) = 1
)
SELECT
    floor(age / 10) * 10 AS age_band,
    lower(trim(gender)) AS gender,
    insurance_type,
    blood_pressure_systolic,
    blood_pressure_diastolic,
    diagnosis,
    bmi,
    heart_rate,
    glucose_mg_dl,
    cholesterol_mg_dl,
    smoking_status
FROM latest
QUALIFY count(*) OVER (PARTITION BY floor(age / 10) * 10, lower(trim(gender)), insurance_type) >= 5
