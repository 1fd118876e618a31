-- Surplus rows of patient ids; a null counts as one value.
SELECT checked, distinct_values, checked - distinct_values AS violations, checked = distinct_values AS valid FROM (
  SELECT count(*)::BIGINT AS checked,
         (count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
  FROM patient_records
)
