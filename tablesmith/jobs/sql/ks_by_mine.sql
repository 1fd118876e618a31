-- Largest gap between the real and a candidate's distribution function per mine and measure.
WITH r AS (
  UNPIVOT (SELECT upper(trim(mine_id)) AS mine_id, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM mine_production)
  ON tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost INTO NAME column_name VALUE v
), s AS (
  UNPIVOT (SELECT candidate_id, upper(trim(mine_id)) AS mine_id, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM synthetic_production)
  ON tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost INTO NAME column_name VALUE v
), p AS (
  SELECT candidate_id, mine_id, column_name, v, 1 AS isr FROM r, (SELECT DISTINCT candidate_id FROM synthetic_production) WHERE NOT isnan(v)
  UNION ALL SELECT candidate_id, mine_id, column_name, v, 0 FROM s WHERE NOT isnan(v)
), c AS (
  SELECT candidate_id, mine_id, column_name, sum(isr) OVER w AS cr, sum(1 - isr) OVER w AS cs, sum(isr) OVER g AS nr, sum(1 - isr) OVER g AS ns
  FROM p
  WINDOW w AS (PARTITION BY candidate_id, mine_id, column_name ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY candidate_id, mine_id, column_name)
)
SELECT candidate_id, mine_id, column_name, max(nr)::BIGINT AS n_real, max(ns)::BIGINT AS n_syn,
  max(CASE WHEN nr > 0 AND ns > 0 THEN abs(cr / nr - cs / ns) END) AS ks_statistic
FROM c GROUP BY candidate_id, mine_id, column_name
