-- Both tables scaled by the production table's mean and population deviation; null and NaN as 0 first.
WITH z AS (
  SELECT CASE WHEN tonnage IS NULL OR isnan(tonnage) THEN 0 ELSE tonnage END AS tonnage,
         CASE WHEN energy_used IS NULL OR isnan(energy_used) THEN 0 ELSE energy_used END AS energy_used,
         CASE WHEN ore_grade IS NULL OR isnan(ore_grade) THEN 0 ELSE ore_grade END AS ore_grade,
         CASE WHEN equipment_hours IS NULL OR isnan(equipment_hours) THEN 0 ELSE equipment_hours END AS equipment_hours,
         CASE WHEN maintenance_cost IS NULL OR isnan(maintenance_cost) THEN 0 ELSE maintenance_cost END AS maintenance_cost
  FROM mine_production
), m AS (
  SELECT avg(tonnage) mt, coalesce(nullif(stddev_pop(tonnage), 0), 1) st,
         avg(energy_used) me, coalesce(nullif(stddev_pop(energy_used), 0), 1) se,
         avg(ore_grade) mo, coalesce(nullif(stddev_pop(ore_grade), 0), 1) so,
         avg(equipment_hours) mh, coalesce(nullif(stddev_pop(equipment_hours), 0), 1) sh,
         avg(maintenance_cost) mc, coalesce(nullif(stddev_pop(maintenance_cost), 0), 1) sm
  FROM z
), u AS (
  SELECT 'real' AS side, NULL::VARCHAR AS candidate_id, mine_id, date, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM mine_production
  UNION ALL
  SELECT 'synthetic', candidate_id, mine_id, date, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM synthetic_production
)
SELECT side, candidate_id, mine_id, date,
  (CASE WHEN tonnage IS NULL OR isnan(tonnage) THEN 0 ELSE tonnage END - mt) / st AS tonnage,
  (CASE WHEN energy_used IS NULL OR isnan(energy_used) THEN 0 ELSE energy_used END - me) / se AS energy_used,
  (CASE WHEN ore_grade IS NULL OR isnan(ore_grade) THEN 0 ELSE ore_grade END - mo) / so AS ore_grade,
  (CASE WHEN equipment_hours IS NULL OR isnan(equipment_hours) THEN 0 ELSE equipment_hours END - mh) / sh AS equipment_hours,
  (CASE WHEN maintenance_cost IS NULL OR isnan(maintenance_cost) THEN 0 ELSE maintenance_cost END - mc) / sm AS maintenance_cost
FROM u, m
