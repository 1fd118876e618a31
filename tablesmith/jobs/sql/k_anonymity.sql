-- Group sizes over age, gender and insurance_type (nulls group together), k = 5.
WITH g AS (SELECT count(*) AS size FROM patient_records GROUP BY age, gender, insurance_type)
SELECT count(*)::BIGINT AS groups, min(size)::BIGINT AS min_group_size,
       count(*) FILTER (WHERE size < 5)::BIGINT AS groups_below_k,
       coalesce(sum(size) FILTER (WHERE size < 5), 0)::BIGINT AS rows_below_k,
       count(*) FILTER (WHERE size < 5) = 0 AS is_k_anonymous
FROM g
