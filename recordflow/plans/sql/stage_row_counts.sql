-- stage row counts (DuckDB), over the source tables as views.
WITH t AS (
  SELECT count(*) AS raw, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS keys
  FROM customer_records
)
SELECT 'extract' AS stage, raw::BIGINT AS rows_in, raw::BIGINT AS rows_out FROM t
UNION ALL SELECT 'transform', raw::BIGINT, keys::BIGINT FROM t
UNION ALL SELECT 'load', keys::BIGINT, keys::BIGINT FROM t
