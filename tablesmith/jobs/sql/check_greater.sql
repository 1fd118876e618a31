-- Records whose systolic pressure is missing or not strictly above the diastolic.
WITH f AS (
  SELECT blood_pressure_systolic IS NULL OR isnan(blood_pressure_systolic)
      OR blood_pressure_diastolic IS NULL OR isnan(blood_pressure_diastolic)
      OR NOT (blood_pressure_systolic > blood_pressure_diastolic) AS bad
  FROM patient_records
)
SELECT count(*)::BIGINT AS checked, count(*) FILTER (WHERE bad)::BIGINT AS violations,
       count(*) FILTER (WHERE bad) = 0 AS valid
FROM f
