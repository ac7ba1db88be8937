-- column null profile (DuckDB), over the source tables as views.
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE customer_name IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE email IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE phone IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE amount IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE created_at IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE batch_id IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE ingested_at IS NULL) / count(*) END::DOUBLE AS null_pct
FROM customer_records
