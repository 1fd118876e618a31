-- Weighted overall score and grade of each distinct run.
WITH r AS (SELECT DISTINCT * FROM evaluation_runs),
s AS (SELECT run_id, dataset_id, candidate,
        0.4 * coalesce(statistical_score, 0) + 0.4 * coalesce(utility_score, 0) + 0.2 * coalesce(privacy_score, 0) AS o
      FROM r)
SELECT run_id, dataset_id, candidate, round(o, 2) AS overall_score,
  CASE WHEN isnan(o) THEN 'F' WHEN o >= 90 THEN 'A+' WHEN o >= 85 THEN 'A' WHEN o >= 80 THEN 'A-' WHEN o >= 75 THEN 'B+'
       WHEN o >= 70 THEN 'B' WHEN o >= 65 THEN 'B-' WHEN o >= 60 THEN 'C+' WHEN o >= 55 THEN 'C' WHEN o >= 50 THEN 'C-'
       ELSE 'F' END AS grade
FROM s
