-- Reading times that go backwards in arrival order (received_at, reading_id), or are null.
WITH o AS (
  SELECT "timestamp" AS v, lag("timestamp") OVER (ORDER BY received_at, reading_id) AS p FROM equipment_telemetry
)
SELECT count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE v IS NULL OR (p IS NOT NULL AND p > v))::BIGINT AS violations,
       count(*) FILTER (WHERE v IS NULL OR (p IS NOT NULL AND p > v)) = 0 AS valid
FROM o
