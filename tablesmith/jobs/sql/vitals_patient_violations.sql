-- Per patient over distinct readings: readings, missing pressures, pressure-order failures.
WITH d AS (SELECT * FROM vital_signs QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
f AS (
  SELECT patient_id,
         systolic_bp_mmhg IS NOT NULL AND NOT isnan(systolic_bp_mmhg) AND diastolic_bp_mmhg IS NOT NULL AND NOT isnan(diastolic_bp_mmhg) AS both_ok,
         systolic_bp_mmhg > diastolic_bp_mmhg AS ordered
  FROM d
)
SELECT patient_id, count(*)::BIGINT AS readings, count(*) FILTER (WHERE NOT both_ok)::BIGINT AS missing_pressures,
       count(*) FILTER (WHERE NOT (both_ok AND coalesce(ordered, false)))::BIGINT AS pressure_order_failures
FROM f GROUP BY patient_id
