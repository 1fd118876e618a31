-- Advice codes and a verdict per distinct run.
WITH r AS (SELECT DISTINCT * FROM evaluation_runs),
s AS (SELECT *, 0.4 * coalesce(statistical_score, 0) + 0.4 * coalesce(utility_score, 0) + 0.2 * coalesce(privacy_score, 0) AS o FROM r)
SELECT run_id, 'advice' AS kind, 'improve_statistical' AS code FROM s
  WHERE NOT isnan(coalesce(statistical_score, 0)) AND coalesce(statistical_score, 0) < 70
UNION ALL SELECT run_id, 'advice', 'improve_utility' FROM s
  WHERE NOT isnan(coalesce(utility_score, 0)) AND coalesce(utility_score, 0) < 60
UNION ALL SELECT run_id, 'advice', 'improve_privacy' FROM s
  WHERE NOT isnan(coalesce(privacy_score, 0)) AND coalesce(privacy_score, 0) < 50
UNION ALL SELECT run_id, 'advice', 'preserve_correlations' FROM s
  WHERE NOT isnan(coalesce(correlation_similarity, 0)) AND coalesce(correlation_similarity, 0) < 0.7
UNION ALL SELECT run_id, 'verdict',
  CASE WHEN isnan(o) THEN 'insufficient' WHEN o >= 80 THEN 'excellent' WHEN o >= 70 THEN 'good'
       WHEN o >= 50 THEN 'acceptable' ELSE 'insufficient' END FROM s
