-- Pearson matrices over pairwise-complete rows, real side and every candidate.
WITH rows AS (
  SELECT 'real' AS side, row_number() OVER () AS rid, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM mine_production
  UNION ALL
  SELECT candidate_id, row_number() OVER () + 1000000000, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM synthetic_production
), l AS (
  SELECT side, rid, column_name, v FROM (
    UNPIVOT rows ON tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost INTO NAME column_name VALUE v
  ) WHERE NOT isnan(v)
), cells AS (
  SELECT DISTINCT s.side, a.c AS column_a, b.c AS column_b
  FROM (SELECT DISTINCT side FROM rows) s,
       (VALUES ('tonnage'), ('energy_used'), ('ore_grade'), ('equipment_hours'), ('maintenance_cost')) a(c),
       (VALUES ('tonnage'), ('energy_used'), ('ore_grade'), ('equipment_hours'), ('maintenance_cost')) b(c)
), p AS (
  SELECT x.side, x.column_name AS column_a, y.column_name AS column_b,
         regr_count(y.v, x.v) AS n, regr_sxy(y.v, x.v) AS sxy, regr_sxx(y.v, x.v) AS sxx, regr_syy(y.v, x.v) AS syy
  FROM l x JOIN l y ON x.side = y.side AND x.rid = y.rid GROUP BY ALL
)
SELECT c.side, c.column_a, c.column_b,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN (CASE WHEN c.column_a = c.column_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END) END AS correlation
FROM cells c LEFT JOIN p USING (side, column_a, column_b)
