-- Downloadable datasets with the best overall score and grade of their distinct runs.
WITH s AS (
  SELECT DISTINCT run_id, dataset_id,
    0.4 * CASE WHEN isnan(statistical_score) THEN 0 ELSE coalesce(statistical_score, 0) END
    + 0.4 * CASE WHEN isnan(utility_score) THEN 0 ELSE coalesce(utility_score, 0) END
    + 0.2 * CASE WHEN isnan(privacy_score) THEN 0 ELSE coalesce(privacy_score, 0) END AS o
  FROM evaluation_runs
), b AS (SELECT dataset_id, count(*) AS runs, max(o) AS o FROM s GROUP BY dataset_id)
SELECT dataset_id, name, size_bytes, created_at, coalesce(runs, 0)::BIGINT AS runs, round(o, 2) AS best_overall,
  CASE WHEN o >= 90 THEN 'A+' WHEN o >= 85 THEN 'A' WHEN o >= 80 THEN 'A-' WHEN o >= 75 THEN 'B+'
       WHEN o >= 70 THEN 'B' WHEN o >= 65 THEN 'B-' WHEN o >= 60 THEN 'C+' WHEN o >= 55 THEN 'C' WHEN o >= 50 THEN 'C-'
       WHEN o IS NOT NULL THEN 'F' END AS grade
FROM dataset_catalog LEFT JOIN b USING (dataset_id)
WHERE name LIKE '%.csv' AND NOT starts_with(name, 'tmp_')
