-- Vital-sign rows with no null and no NaN.
SELECT * FROM vital_signs
WHERE reading_id IS NOT NULL AND "timestamp" IS NOT NULL AND received_at IS NOT NULL AND patient_id IS NOT NULL
  AND device_id IS NOT NULL AND activity_level IS NOT NULL AND alert_triggered IS NOT NULL AND medication_administered IS NOT NULL
  AND NOT isnan(coalesce(heart_rate_bpm, 'NaN'::DOUBLE)) AND NOT isnan(coalesce(systolic_bp_mmhg, 'NaN'::DOUBLE))
  AND NOT isnan(coalesce(diastolic_bp_mmhg, 'NaN'::DOUBLE)) AND NOT isnan(coalesce(oxygen_saturation_percent, 'NaN'::DOUBLE))
  AND NOT isnan(coalesce(respiratory_rate_bpm, 'NaN'::DOUBLE)) AND NOT isnan(coalesce(body_temperature_c, 'NaN'::DOUBLE))
