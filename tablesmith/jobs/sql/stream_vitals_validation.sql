-- Rule counts over distinct bedside readings.
WITH d AS (SELECT * FROM vital_signs QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
f AS (
  SELECT systolic_bp_mmhg IS NOT NULL AND NOT isnan(systolic_bp_mmhg) AND diastolic_bp_mmhg IS NOT NULL AND NOT isnan(diastolic_bp_mmhg) AS both_ok,
         systolic_bp_mmhg > diastolic_bp_mmhg AS ordered
  FROM d
)
SELECT 'pressure_order' AS rule, count(*)::BIGINT AS checked, count(*) FILTER (WHERE NOT (both_ok AND coalesce(ordered, false)))::BIGINT AS violations FROM f
UNION ALL SELECT 'pressures_present', count(*), count(*) FILTER (WHERE NOT both_ok) FROM f
