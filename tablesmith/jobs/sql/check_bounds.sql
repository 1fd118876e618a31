-- Values strictly outside the energy template's bounds; null and NaN pass.
WITH b(column_name, lo, hi) AS (VALUES ('power_output', 0.0, 1000.0), ('max_capacity', 500.0, 1000.0), ('efficiency', 70.0, 95.0)),
v AS (
  SELECT 'power_output' AS column_name, power_output AS x FROM station_output
  UNION ALL SELECT 'max_capacity', max_capacity FROM station_output
  UNION ALL SELECT 'efficiency', efficiency FROM station_output
)
SELECT v.column_name, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND x < lo)::BIGINT AS below_min,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND x > hi)::BIGINT AS above_max,
       (count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND (x < lo OR x > hi))) = 0 AS valid
FROM v JOIN b USING (column_name) GROUP BY v.column_name
