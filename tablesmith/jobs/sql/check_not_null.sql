-- Missing values per station_output column declared non-nullable by the energy template.
SELECT column_name, checked, violations, violations = 0 AS valid FROM (
  SELECT 'station_id' AS column_name, count(*)::BIGINT AS checked,
         count(*) FILTER (WHERE station_id IS NULL)::BIGINT AS violations FROM station_output
  UNION ALL SELECT 'timestamp', count(*), count(*) FILTER (WHERE "timestamp" IS NULL) FROM station_output
  UNION ALL SELECT 'power_output', count(*), count(*) FILTER (WHERE power_output IS NULL OR isnan(power_output)) FROM station_output
  UNION ALL SELECT 'max_capacity', count(*), count(*) FILTER (WHERE max_capacity IS NULL OR isnan(max_capacity)) FROM station_output
  UNION ALL SELECT 'efficiency', count(*), count(*) FILTER (WHERE efficiency IS NULL OR isnan(efficiency)) FROM station_output
)
