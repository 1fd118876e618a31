-- Tonnage and energy means per mine, production against each candidate.
WITH r AS (
  SELECT mine_id, column_name, v FROM (UNPIVOT (SELECT mine_id, tonnage, energy_used FROM mine_production)
  ON tonnage, energy_used INTO NAME column_name VALUE v) WHERE NOT isnan(v)
), s AS (
  SELECT candidate_id, mine_id, column_name, v FROM (UNPIVOT (SELECT candidate_id, mine_id, tonnage, energy_used FROM synthetic_production)
  ON tonnage, energy_used INTO NAME column_name VALUE v) WHERE NOT isnan(v)
), ra AS (SELECT mine_id, column_name, count(*) AS real_count, avg(v) AS real_mean FROM r GROUP BY ALL),
sa AS (SELECT candidate_id, mine_id, column_name, count(*) AS syn_count, avg(v) AS syn_mean FROM s GROUP BY ALL),
rr AS (SELECT c.candidate_id, ra.* FROM ra, (SELECT DISTINCT candidate_id FROM synthetic_production) c)
SELECT coalesce(rr.candidate_id, sa.candidate_id) AS candidate_id, coalesce(rr.mine_id, sa.mine_id) AS mine_id,
       coalesce(rr.column_name, sa.column_name) AS column_name,
       coalesce(real_count, 0)::BIGINT AS real_count, coalesce(syn_count, 0)::BIGINT AS syn_count,
       real_mean, syn_mean, abs(real_mean - syn_mean) AS mean_diff
FROM rr FULL OUTER JOIN sa ON rr.candidate_id = sa.candidate_id AND rr.mine_id IS NOT DISTINCT FROM sa.mine_id AND rr.column_name = sa.column_name
