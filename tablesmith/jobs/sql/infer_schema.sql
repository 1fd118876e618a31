-- Semantic type, nullability, numeric range and category list per patient-record column.
WITH n AS (SELECT count(*)::DOUBLE AS total FROM patient_records),
st AS (SELECT patient_id, gender, diagnosis, smoking_status, insurance_type, emergency_contact FROM patient_records),
s AS (
  SELECT * FROM st UNPIVOT INCLUDE NULLS (v FOR column_name IN (patient_id, gender, diagnosis, smoking_status, insurance_type, emergency_contact))
), ss AS (
  SELECT column_name, count(DISTINCT v) AS nd, bool_or(v IS NULL) AS nullable,
         coalesce(list(DISTINCT v ORDER BY v) FILTER (WHERE v IS NOT NULL), []::VARCHAR[]) AS cats
  FROM s GROUP BY column_name
), dt AS (
  SELECT age, blood_pressure_systolic, blood_pressure_diastolic, bmi, heart_rate::DOUBLE AS heart_rate,
         glucose_mg_dl::DOUBLE AS glucose_mg_dl, cholesterol_mg_dl::DOUBLE AS cholesterol_mg_dl FROM patient_records
), d AS (
  SELECT * FROM dt UNPIVOT INCLUDE NULLS (v FOR column_name IN (age, blood_pressure_systolic, blood_pressure_diastolic, bmi, heart_rate, glucose_mg_dl, cholesterol_mg_dl))
),
ds AS (
  SELECT column_name, bool_or(v IS NULL OR isnan(v)) AS nullable,
         min(v) FILTER (WHERE NOT isnan(v)) AS min_value, max(v) FILTER (WHERE NOT isnan(v)) AS max_value
  FROM d GROUP BY column_name
)
SELECT column_name,
       CASE WHEN nd / total < 0.1 THEN 'categorical' WHEN contains(lower(column_name), 'id') THEN 'id' ELSE 'categorical' END AS semantic_type,
       nullable, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
       CASE WHEN nd / total < 0.1 THEN cats END AS categories
FROM ss, n
UNION ALL
SELECT column_name, 'continuous', nullable, min_value, max_value, NULL FROM ds
UNION ALL
SELECT 'registered_at', 'datetime', bool_or(registered_at IS NULL), NULL, NULL, NULL FROM patient_records
