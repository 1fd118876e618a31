-- Named predicates over telemetry; false or null fails.
SELECT rule, checked, violations, violations = 0 AS valid FROM (
  SELECT 'temperature_sane' AS rule, count(*)::BIGINT AS checked,
         count(*) FILTER (WHERE NOT coalesce(equipment_temperature_c BETWEEN 0 AND 150, false))::BIGINT AS violations
  FROM equipment_telemetry
  UNION ALL SELECT 'alert_flag', count(*), count(*) FILTER (WHERE NOT coalesce(maintenance_alert IN (0, 1), false))
  FROM equipment_telemetry
  UNION ALL SELECT 'weather_known', count(*),
         count(*) FILTER (WHERE NOT coalesce(weather_condition IN ('clear', 'rain', 'wind', 'storm'), false))
  FROM equipment_telemetry
)
