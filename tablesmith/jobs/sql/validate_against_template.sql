-- Findings of production reports against the mining template (all template columns exist).
WITH f AS (
  SELECT 'unknown_category' AS check_name, 'mine_id' AS column_name,
         count(DISTINCT mine_id) FILTER (WHERE mine_id NOT IN ('MINE001', 'MINE002', 'MINE003', 'MINE004'))::BIGINT AS violations
  FROM mine_production
  UNION ALL SELECT 'null', 'mine_id', count(*) FILTER (WHERE mine_id IS NULL) FROM mine_production
  UNION ALL SELECT 'null', 'date', count(*) FILTER (WHERE date IS NULL) FROM mine_production
  UNION ALL SELECT 'null', 'tonnage', count(*) FILTER (WHERE tonnage IS NULL OR isnan(tonnage)) FROM mine_production
  UNION ALL SELECT 'below_min', 'tonnage', count(*) FILTER (WHERE NOT isnan(tonnage) AND tonnage < 0) FROM mine_production
  UNION ALL SELECT 'above_max', 'tonnage', count(*) FILTER (WHERE NOT isnan(tonnage) AND tonnage > 2000) FROM mine_production
  UNION ALL SELECT 'null', 'energy_used', count(*) FILTER (WHERE energy_used IS NULL OR isnan(energy_used)) FROM mine_production
  UNION ALL SELECT 'below_min', 'energy_used', count(*) FILTER (WHERE NOT isnan(energy_used) AND energy_used < 0) FROM mine_production
  UNION ALL SELECT 'above_max', 'energy_used', count(*) FILTER (WHERE NOT isnan(energy_used) AND energy_used > 5000) FROM mine_production
  UNION ALL SELECT 'null', 'ore_grade', count(*) FILTER (WHERE ore_grade IS NULL OR isnan(ore_grade)) FROM mine_production
  UNION ALL SELECT 'below_min', 'ore_grade', count(*) FILTER (WHERE NOT isnan(ore_grade) AND ore_grade < 0.5) FROM mine_production
  UNION ALL SELECT 'above_max', 'ore_grade', count(*) FILTER (WHERE NOT isnan(ore_grade) AND ore_grade > 5) FROM mine_production
  UNION ALL SELECT 'null', 'equipment_hours', count(*) FILTER (WHERE equipment_hours IS NULL OR isnan(equipment_hours)) FROM mine_production
  UNION ALL SELECT 'below_min', 'equipment_hours', count(*) FILTER (WHERE NOT isnan(equipment_hours) AND equipment_hours < 8) FROM mine_production
  UNION ALL SELECT 'above_max', 'equipment_hours', count(*) FILTER (WHERE NOT isnan(equipment_hours) AND equipment_hours > 24) FROM mine_production
  UNION ALL SELECT 'null', 'maintenance_cost', count(*) FILTER (WHERE maintenance_cost IS NULL OR isnan(maintenance_cost)) FROM mine_production
  UNION ALL SELECT 'below_min', 'maintenance_cost', count(*) FILTER (WHERE NOT isnan(maintenance_cost) AND maintenance_cost < 500) FROM mine_production
  UNION ALL SELECT 'above_max', 'maintenance_cost', count(*) FILTER (WHERE NOT isnan(maintenance_cost) AND maintenance_cost > 2000) FROM mine_production
)
SELECT check_name, column_name, violations FROM f WHERE violations > 0
