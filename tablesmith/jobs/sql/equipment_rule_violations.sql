-- Per machine over first arrivals of each reading: readings and mining rule failures.
WITH d AS (
  SELECT * FROM equipment_telemetry QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
)
SELECT equipment_id, min(mine_id) AS mine_id, count(*)::BIGINT AS readings,
  count(*) FILTER (WHERE tonnage_processed IS NULL OR isnan(tonnage_processed) OR tonnage_processed < 0)::BIGINT AS negative_tonnage,
  count(*) FILTER (WHERE tonnage_processed > 0 AND NOT isnan(tonnage_processed))::BIGINT AS ratio_checked,
  count(*) FILTER (WHERE tonnage_processed > 0 AND NOT isnan(tonnage_processed) AND (energy_consumption_kwh IS NULL
      OR isnan(energy_consumption_kwh) OR energy_consumption_kwh / tonnage_processed < 2
      OR energy_consumption_kwh / tonnage_processed > 4))::BIGINT AS ratio_violations,
  count(*) FILTER (WHERE tonnage_processed IS NULL OR isnan(tonnage_processed) OR energy_consumption_kwh IS NULL
      OR isnan(energy_consumption_kwh) OR ore_grade_percent IS NULL OR isnan(ore_grade_percent)
      OR equipment_temperature_c IS NULL OR isnan(equipment_temperature_c) OR vibration_level IS NULL
      OR isnan(vibration_level))::BIGINT AS missing_measures
FROM d GROUP BY equipment_id
