-- Production values outside the mining template's inclusive bounds; null and NaN fail.
WITH b(column_name, lo, hi) AS (VALUES ('tonnage', 0.0, 2000.0), ('energy_used', 0.0, 5000.0), ('ore_grade', 0.5, 5.0),
                                        ('equipment_hours', 8.0, 24.0), ('maintenance_cost', 500.0, 2000.0)),
v AS (
  SELECT 'tonnage' AS column_name, tonnage AS x FROM mine_production
  UNION ALL SELECT 'energy_used', energy_used FROM mine_production
  UNION ALL SELECT 'ore_grade', ore_grade FROM mine_production
  UNION ALL SELECT 'equipment_hours', equipment_hours FROM mine_production
  UNION ALL SELECT 'maintenance_cost', maintenance_cost FROM mine_production
)
SELECT column_name, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE x IS NULL OR isnan(x) OR x < lo OR x > hi)::BIGINT AS violations,
       count(*) FILTER (WHERE x IS NULL OR isnan(x) OR x < lo OR x > hi) = 0 AS valid
FROM v JOIN b USING (column_name) GROUP BY column_name
