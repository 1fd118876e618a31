-- Statistical score per candidate: KS share similar and correlation similarity, graded.
WITH ks AS (
  WITH r AS (
    UNPIVOT (SELECT tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM mine_production)
    ON tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost INTO NAME column_name VALUE v
  ), s AS (
    UNPIVOT (SELECT candidate_id, tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost FROM synthetic_production)
    ON tonnage, energy_used, ore_grade, equipment_hours, maintenance_cost INTO NAME column_name VALUE v
  ), rc AS (SELECT column_name, v FROM r WHERE NOT isnan(v)),
  sc AS (SELECT candidate_id, column_name, v FROM s WHERE NOT isnan(v)),
  pts AS (
    SELECT c.candidate_id, rc.column_name, rc.v, 1 AS isr FROM rc JOIN (SELECT DISTINCT candidate_id, column_name FROM sc) c USING (column_name)
    UNION ALL SELECT candidate_id, column_name, v, 0 FROM sc
  ), cum AS (
    SELECT candidate_id, column_name, v,
           sum(isr) OVER w AS cr, sum(1 - isr) OVER w AS cs,
           sum(isr) OVER p AS nr, sum(1 - isr) OVER p AS ns
    FROM pts
    WINDOW w AS (PARTITION BY candidate_id, column_name ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           p AS (PARTITION BY candidate_id, column_name)
  ), d AS (
    SELECT candidate_id, column_name, max(nr)::BIGINT AS n_real, max(ns)::BIGINT AS n_syn, max(abs(cr / nr - cs / ns)) AS ks_statistic
    FROM cum WHERE nr > 0 AND ns > 0 GROUP BY candidate_id, column_name
  ), l AS (
    SELECT *, ks_statistic * (sqrt(n_real * n_syn / (n_real + n_syn)) + 0.12 + 0.11 / sqrt(n_real * n_syn / (n_real + n_syn))) AS lam FROM d
  )
  SELECT candidate_id, column_name, n_real, n_syn, ks_statistic,
    CASE WHEN lam < 0.2 THEN 1.0 ELSE
      2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * lam * lam)) FROM range(1, 101) t(j)) END AS p_value,
    CASE WHEN lam < 0.2 THEN 1.0 ELSE
      2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * lam * lam)) FROM range(1, 101) t(j)) END > 0.05 AS similar
  FROM l
), sim AS (
  WITH m AS (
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
  ), o(c, i) AS (VALUES ('tonnage', 0), ('energy_used', 1), ('ore_grade', 2), ('equipment_hours', 3), ('maintenance_cost', 4)),
  cells AS (
    SELECT s.side AS candidate_id, s.column_a, s.column_b, r.correlation AS rv, s.correlation AS sv,
           oa.i < ob.i AS upper
    FROM m s JOIN m r ON r.side = 'real' AND r.column_a = s.column_a AND r.column_b = s.column_b
    JOIN o oa ON oa.c = s.column_a JOIN o ob ON ob.c = s.column_b
    WHERE s.side <> 'real'
  )
  SELECT candidate_id,
    CASE WHEN count(*) FILTER (WHERE upper AND (rv IS NULL OR sv IS NULL)) = 0
              AND var_pop(rv) FILTER (WHERE upper) > 1e-15 AND var_pop(sv) FILTER (WHERE upper) > 1e-15
         THEN corr(rv, sv) FILTER (WHERE upper) END AS similarity,
    CASE WHEN count(*) FILTER (WHERE rv IS NULL OR sv IS NULL) = 0 THEN sum(abs(rv - sv)) / 25.0 END AS mean_abs_difference
  FROM cells GROUP BY candidate_id
), c AS (SELECT DISTINCT candidate_id FROM synthetic_production),
s AS (
  SELECT c.candidate_id,
         coalesce(100.0 * (SELECT count(*) FILTER (WHERE "similar") FROM ks WHERE ks.candidate_id = c.candidate_id)
                  / nullif((SELECT count(*) FROM ks WHERE ks.candidate_id = c.candidate_id), 0), 50.0) AS ks_score,
         coalesce(greatest(0.0, 100.0 * sim.similarity), 0.0) AS correlation_score
  FROM c LEFT JOIN sim USING (candidate_id)
), t AS (SELECT *, (ks_score + correlation_score) / 2 AS st FROM s)
SELECT candidate_id, round(ks_score, 2) AS ks_score, round(correlation_score, 2) AS correlation_score,
       round(st, 2) AS statistical_score,
       CASE WHEN st >= 90 THEN 'A+' WHEN st >= 85 THEN 'A' WHEN st >= 80 THEN 'A-' WHEN st >= 75 THEN 'B+'
            WHEN st >= 70 THEN 'B' WHEN st >= 65 THEN 'B-' WHEN st >= 60 THEN 'C+' WHEN st >= 55 THEN 'C'
            WHEN st >= 50 THEN 'C-' ELSE 'F' END AS grade
FROM t
