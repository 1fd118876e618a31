-- Null, NaN or negative tonnage and energy.
SELECT column_name, checked, violations, violations = 0 AS valid FROM (
  SELECT 'tonnage' AS column_name, count(*)::BIGINT AS checked,
         count(*) FILTER (WHERE tonnage IS NULL OR isnan(tonnage) OR tonnage < 0)::BIGINT AS violations FROM mine_production
  UNION ALL SELECT 'energy_used', count(*),
         count(*) FILTER (WHERE energy_used IS NULL OR isnan(energy_used) OR energy_used < 0) FROM mine_production
)
