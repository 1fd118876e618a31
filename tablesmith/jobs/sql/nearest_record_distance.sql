-- Brute-force nearest-real-record distances after scaling, summarised per candidate.
WITH sc AS (
  SELECT side, candidate_id, tonnage AS a, energy_used AS b, ore_grade AS c, equipment_hours AS d, maintenance_cost AS e FROM (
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
      SELECT 'real' AS side, NULL::VARCHAR AS candidate_id, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM mine_production
      UNION ALL SELECT 'synthetic', candidate_id, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM synthetic_production
    )
    SELECT side, candidate_id,
      (CASE WHEN tonnage IS NULL OR isnan(tonnage) THEN 0 ELSE tonnage END - mt) / st AS tonnage,
      (CASE WHEN energy_used IS NULL OR isnan(energy_used) THEN 0 ELSE energy_used END - me) / se AS energy_used,
      (CASE WHEN ore_grade IS NULL OR isnan(ore_grade) THEN 0 ELSE ore_grade END - mo) / so AS ore_grade,
      (CASE WHEN equipment_hours IS NULL OR isnan(equipment_hours) THEN 0 ELSE equipment_hours END - mh) / sh AS equipment_hours,
      (CASE WHEN maintenance_cost IS NULL OR isnan(maintenance_cost) THEN 0 ELSE maintenance_cost END - mc) / sm AS maintenance_cost
    FROM u, m
  )
), rp AS (SELECT DISTINCT a, b, c, d, e FROM sc WHERE side = 'real'),
sp AS (SELECT row_number() OVER () AS sid, * FROM sc WHERE side = 'synthetic'),
nn AS (
  SELECT sid, any_value(candidate_id) AS candidate_id,
         sqrt(min((s.a - r.a) ^ 2 + (s.b - r.b) ^ 2 + (s.c - r.c) ^ 2 + (s.d - r.d) ^ 2 + (s.e - r.e) ^ 2)) AS dist
  FROM sp s, rp r GROUP BY sid
), q AS (SELECT candidate_id, quantile_cont(dist, 0.05) AS p5, avg(dist) AS mu FROM nn GROUP BY candidate_id)
SELECT candidate_id, avg(dist) AS mean_distance, stddev_pop(dist) AS std_distance, min(dist) AS min_distance, max(dist) AS max_distance,
       count(*) FILTER (WHERE dist < p5)::BIGINT AS risky_count, 100.0 * count(*) FILTER (WHERE dist < p5) / count(*) AS risky_percent,
       count(*) FILTER (WHERE dist = 0)::BIGINT AS zero_count, least(100.0, 100.0 * avg(dist)) AS privacy_score
FROM nn JOIN q USING (candidate_id) GROUP BY candidate_id
