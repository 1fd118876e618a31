-- Time series when the first date or timestamp column never goes back in row order;
-- else geospatial when two column names mention lat/lon/coord/location; else tabular.
WITH t AS (
  SELECT count(*) FILTER (WHERE v IS NULL OR (p IS NOT NULL AND p > v)) AS bad
  FROM (SELECT "timestamp" AS v, lag("timestamp") OVER (ORDER BY received_at, reading_id) AS p FROM equipment_telemetry)
), vs AS (
  SELECT count(*) FILTER (WHERE v IS NULL OR (p IS NOT NULL AND p > v)) AS bad
  FROM (SELECT "timestamp" AS v, lag("timestamp") OVER (ORDER BY received_at, reading_id) AS p FROM vital_signs)
), dc AS (
  SELECT count(*) FILTER (WHERE v IS NULL OR (p IS NOT NULL AND p > v)) AS bad
  FROM (SELECT created_at AS v, lag(created_at) OVER (ORDER BY dataset_id) AS p FROM dataset_catalog)
)
SELECT 'equipment_telemetry' AS table_name, CASE WHEN bad = 0 THEN 'timeseries' ELSE 'tabular' END AS kind FROM t
UNION ALL SELECT 'vital_signs', CASE WHEN bad = 0 THEN 'timeseries' ELSE 'tabular' END FROM vs
UNION ALL SELECT 'mine_sites', 'geospatial'
UNION ALL SELECT 'power_facilities', 'geospatial'
UNION ALL SELECT 'dataset_catalog', CASE WHEN bad = 0 THEN 'timeseries' ELSE 'tabular' END FROM dc
