-- Rule counts over the first arrival of each telemetry reading.
WITH d AS (
  SELECT * FROM equipment_telemetry QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
)
SELECT 'tonnage_non_negative' AS rule, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE tonnage_processed IS NULL OR isnan(tonnage_processed) OR tonnage_processed < 0)::BIGINT AS violations FROM d
UNION ALL
SELECT 'energy_non_negative', count(*), count(*) FILTER (WHERE energy_consumption_kwh IS NULL OR isnan(energy_consumption_kwh) OR energy_consumption_kwh < 0) FROM d
UNION ALL
SELECT 'energy_ratio', count(*) FILTER (WHERE tonnage_processed > 0 AND NOT isnan(tonnage_processed)),
       count(*) FILTER (WHERE tonnage_processed > 0 AND NOT isnan(tonnage_processed) AND (energy_consumption_kwh IS NULL OR isnan(energy_consumption_kwh)
          OR energy_consumption_kwh / tonnage_processed < 2 OR energy_consumption_kwh / tonnage_processed > 4)) FROM d
