-- Share of missing values per column, production against each candidate.
WITH r AS (
  SELECT avg(CASE WHEN mine_id IS NULL THEN 1.0 ELSE 0.0 END) AS mine_id,
         avg(CASE WHEN date IS NULL THEN 1.0 ELSE 0.0 END) AS date,
         avg(CASE WHEN tonnage IS NULL OR isnan(tonnage) THEN 1.0 ELSE 0.0 END) AS tonnage,
         avg(CASE WHEN energy_used IS NULL OR isnan(energy_used) THEN 1.0 ELSE 0.0 END) AS energy_used,
         avg(CASE WHEN ore_grade IS NULL OR isnan(ore_grade) THEN 1.0 ELSE 0.0 END) AS ore_grade,
         avg(CASE WHEN equipment_hours IS NULL OR isnan(equipment_hours) THEN 1.0 ELSE 0.0 END) AS equipment_hours,
         avg(CASE WHEN maintenance_cost IS NULL OR isnan(maintenance_cost) THEN 1.0 ELSE 0.0 END) AS maintenance_cost
  FROM mine_production
), s AS (
  SELECT candidate_id,
         avg(CASE WHEN mine_id IS NULL THEN 1.0 ELSE 0.0 END) AS mine_id,
         avg(CASE WHEN date IS NULL THEN 1.0 ELSE 0.0 END) AS date,
         avg(CASE WHEN tonnage IS NULL OR isnan(tonnage) THEN 1.0 ELSE 0.0 END) AS tonnage,
         avg(CASE WHEN energy_used IS NULL OR isnan(energy_used) THEN 1.0 ELSE 0.0 END) AS energy_used,
         avg(CASE WHEN ore_grade IS NULL OR isnan(ore_grade) THEN 1.0 ELSE 0.0 END) AS ore_grade,
         avg(CASE WHEN equipment_hours IS NULL OR isnan(equipment_hours) THEN 1.0 ELSE 0.0 END) AS equipment_hours,
         avg(CASE WHEN maintenance_cost IS NULL OR isnan(maintenance_cost) THEN 1.0 ELSE 0.0 END) AS maintenance_cost
  FROM synthetic_production GROUP BY candidate_id
), rl AS (UNPIVOT r ON COLUMNS(*) INTO NAME column_name VALUE real_null_rate),
sl AS (UNPIVOT s ON COLUMNS(* EXCLUDE (candidate_id)) INTO NAME column_name VALUE syn_null_rate)
SELECT candidate_id, column_name, real_null_rate::DOUBLE AS real_null_rate, syn_null_rate::DOUBLE AS syn_null_rate,
       abs(real_null_rate - syn_null_rate)::DOUBLE AS null_rate_gap
FROM sl JOIN rl USING (column_name)
