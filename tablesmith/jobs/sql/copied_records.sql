-- Candidate rows equal to some production row on every shared column (null equals null).
SELECT s.candidate_id, s.mine_id, s.date, s.tonnage, s.energy_used, s.ore_grade, s.equipment_hours, s.maintenance_cost
FROM synthetic_production s
WHERE EXISTS (
  SELECT 1 FROM mine_production r
  WHERE r.mine_id IS NOT DISTINCT FROM s.mine_id AND r.date IS NOT DISTINCT FROM s.date
    AND r.tonnage IS NOT DISTINCT FROM s.tonnage AND r.energy_used IS NOT DISTINCT FROM s.energy_used
    AND r.ore_grade IS NOT DISTINCT FROM s.ore_grade AND r.equipment_hours IS NOT DISTINCT FROM s.equipment_hours
    AND r.maintenance_cost IS NOT DISTINCT FROM s.maintenance_cost
)
