-- Patient gender and diagnosis values outside the healthcare template's lists.
SELECT 'gender' AS column_name, gender AS value, count(*)::BIGINT AS rows FROM patient_records
WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other') GROUP BY gender
UNION ALL
SELECT 'diagnosis', diagnosis, count(*)::BIGINT FROM patient_records
WHERE diagnosis IS NOT NULL AND diagnosis NOT IN ('Healthy', 'Hypertension', 'Diabetes', 'Heart Disease', 'Other') GROUP BY diagnosis
