-- Shared codes for mine_id over both tables, null as 'nan', in code-point order.
WITH v AS (
  SELECT DISTINCT coalesce(mine_id, 'nan') AS value FROM mine_production
  UNION SELECT DISTINCT coalesce(mine_id, 'nan') FROM synthetic_production
)
SELECT 'mine_id' AS column_name, value, (row_number() OVER (ORDER BY value COLLATE "binary") - 1)::BIGINT AS code FROM v
