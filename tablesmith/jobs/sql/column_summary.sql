-- Per telemetry column: type, non-null count, distinct count and the first arrival's value as text.
WITH f AS (SELECT * FROM equipment_telemetry ORDER BY received_at, reading_id LIMIT 1)
  SELECT 'reading_id' AS column_name, 'bigint' AS data_type, count("reading_id")::BIGINT AS non_null_count,
         count(DISTINCT "reading_id")::BIGINT AS distinct_count, (SELECT "reading_id"::VARCHAR FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'timestamp' AS column_name, 'timestamp_ntz' AS data_type, count("timestamp")::BIGINT AS non_null_count,
         count(DISTINCT "timestamp")::BIGINT AS distinct_count, (SELECT regexp_replace(regexp_replace(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'received_at' AS column_name, 'timestamp_ntz' AS data_type, count("received_at")::BIGINT AS non_null_count,
         count(DISTINCT "received_at")::BIGINT AS distinct_count, (SELECT regexp_replace(regexp_replace(strftime("received_at", '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'mine_id' AS column_name, 'string' AS data_type, count("mine_id")::BIGINT AS non_null_count,
         count(DISTINCT "mine_id")::BIGINT AS distinct_count, (SELECT "mine_id"::VARCHAR FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'equipment_id' AS column_name, 'string' AS data_type, count("equipment_id")::BIGINT AS non_null_count,
         count(DISTINCT "equipment_id")::BIGINT AS distinct_count, (SELECT "equipment_id"::VARCHAR FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'tonnage_processed' AS column_name, 'double' AS data_type, count(CASE WHEN NOT isnan("tonnage_processed") THEN "tonnage_processed" END)::BIGINT AS non_null_count,
         count(DISTINCT CASE WHEN NOT isnan("tonnage_processed") THEN "tonnage_processed" END)::BIGINT AS distinct_count, (SELECT CASE WHEN NOT isnan("tonnage_processed") THEN "tonnage_processed"::VARCHAR END FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'energy_consumption_kwh' AS column_name, 'double' AS data_type, count(CASE WHEN NOT isnan("energy_consumption_kwh") THEN "energy_consumption_kwh" END)::BIGINT AS non_null_count,
         count(DISTINCT CASE WHEN NOT isnan("energy_consumption_kwh") THEN "energy_consumption_kwh" END)::BIGINT AS distinct_count, (SELECT CASE WHEN NOT isnan("energy_consumption_kwh") THEN "energy_consumption_kwh"::VARCHAR END FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'ore_grade_percent' AS column_name, 'double' AS data_type, count(CASE WHEN NOT isnan("ore_grade_percent") THEN "ore_grade_percent" END)::BIGINT AS non_null_count,
         count(DISTINCT CASE WHEN NOT isnan("ore_grade_percent") THEN "ore_grade_percent" END)::BIGINT AS distinct_count, (SELECT CASE WHEN NOT isnan("ore_grade_percent") THEN "ore_grade_percent"::VARCHAR END FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'equipment_temperature_c' AS column_name, 'double' AS data_type, count(CASE WHEN NOT isnan("equipment_temperature_c") THEN "equipment_temperature_c" END)::BIGINT AS non_null_count,
         count(DISTINCT CASE WHEN NOT isnan("equipment_temperature_c") THEN "equipment_temperature_c" END)::BIGINT AS distinct_count, (SELECT CASE WHEN NOT isnan("equipment_temperature_c") THEN "equipment_temperature_c"::VARCHAR END FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'vibration_level' AS column_name, 'double' AS data_type, count(CASE WHEN NOT isnan("vibration_level") THEN "vibration_level" END)::BIGINT AS non_null_count,
         count(DISTINCT CASE WHEN NOT isnan("vibration_level") THEN "vibration_level" END)::BIGINT AS distinct_count, (SELECT CASE WHEN NOT isnan("vibration_level") THEN "vibration_level"::VARCHAR END FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'maintenance_alert' AS column_name, 'bigint' AS data_type, count("maintenance_alert")::BIGINT AS non_null_count,
         count(DISTINCT "maintenance_alert")::BIGINT AS distinct_count, (SELECT "maintenance_alert"::VARCHAR FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'safety_incidents' AS column_name, 'bigint' AS data_type, count("safety_incidents")::BIGINT AS non_null_count,
         count(DISTINCT "safety_incidents")::BIGINT AS distinct_count, (SELECT "safety_incidents"::VARCHAR FROM f) AS first_value
  FROM equipment_telemetry
  UNION ALL
  SELECT 'weather_condition' AS column_name, 'string' AS data_type, count("weather_condition")::BIGINT AS non_null_count,
         count(DISTINCT "weather_condition")::BIGINT AS distinct_count, (SELECT "weather_condition"::VARCHAR FROM f) AS first_value
  FROM equipment_telemetry
