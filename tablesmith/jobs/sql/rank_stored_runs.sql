-- Per dataset: best run (highest overall, earliest, smallest id), mean overall, runs at or above 70 and 80.
WITH r AS (SELECT DISTINCT * FROM evaluation_runs),
s AS (SELECT *, 0.4 * coalesce(statistical_score, 0) + 0.4 * coalesce(utility_score, 0) + 0.2 * coalesce(privacy_score, 0) AS o FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY o DESC, evaluated_at, run_id) AS rk FROM s)
SELECT dataset_id, count(DISTINCT run_id)::BIGINT AS runs,
       max(run_id) FILTER (WHERE rk = 1) AS best_run_id, max(candidate) FILTER (WHERE rk = 1) AS best_candidate,
       round(max(o) FILTER (WHERE rk = 1), 2) AS best_overall, round(avg(o), 2) AS average_overall,
       count(*) FILTER (WHERE o >= 70)::BIGINT AS runs_above_70, count(*) FILTER (WHERE o >= 80)::BIGINT AS runs_above_80
FROM b GROUP BY dataset_id
