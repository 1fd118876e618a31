-- Exact two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per candidate and numeric column.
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
