-- Per machine and day over first arrivals of each reading: readings subject to each rule and those that break it.
WITH d AS (
  SELECT equipment_id, timestamp::DATE AS day, tonnage_processed AS t, energy_consumption_kwh AS e
  FROM equipment_telemetry QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
), r AS (
  SELECT equipment_id, day, 'tonnage_non_negative' AS rule, t IS NULL OR isnan(t) OR t < 0 AS fails FROM d
  UNION ALL SELECT equipment_id, day, 'energy_non_negative', e IS NULL OR isnan(e) OR e < 0 FROM d
  UNION ALL SELECT equipment_id, day, 'energy_ratio', e IS NULL OR isnan(e) OR e / t < 2 OR e / t > 4 FROM d WHERE t > 0 AND NOT isnan(t)
)
SELECT equipment_id, day, rule, count(*)::BIGINT AS checked, count(*) FILTER (WHERE fails)::BIGINT AS violations,
  count(*) FILTER (WHERE fails) / count(*) AS violation_rate
FROM r GROUP BY ALL
