-- etl validate (DuckDB), over the source tables as views.
WITH cleaned AS (
  SELECT customer_id,
         coalesce(trim(upper(replace(replace(customer_name, 'ß', 'SS'), 'ﬁ', 'FI')), ' '), 'UNKNOWN') AS customer_name,
         trim(email, ' ') AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         amount, created_at, batch_id,
         ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM customer_records
), scored AS (
  SELECT *,
         CAST((CASE WHEN customer_name <> 'UNKNOWN' THEN 1 ELSE 0 END)
            + (CASE WHEN email IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / 2 AS data_quality_score
  FROM cleaned
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY data_quality_score DESC, created_at DESC NULLS LAST, ingested_at DESC,
                    batch_id ASC NULLS LAST, customer_name ASC NULLS FIRST, email ASC NULLS FIRST,
                    phone ASC NULLS FIRST, amount ASC NULLS FIRST) AS survivor
  FROM scored
), transformed AS (
  SELECT customer_id, customer_name, email, phone, amount, created_at, batch_id, ingested_at,
         TIMESTAMP '2026-08-01 00:00:00' AS extraction_timestamp,
         'sample_dataset' AS source_system, 'dev' AS environment,
         TIMESTAMP '2026-08-01 00:00:00' AS transformation_timestamp, data_quality_score
  FROM ranked WHERE survivor = 1
), final AS (
  SELECT *, TIMESTAMP '2026-08-01 00:00:00' AS load_timestamp, '2026-08-01' AS load_date,
         data_quality_score >= 0.5 AS is_active
  FROM transformed
), per_key AS (
  SELECT customer_id, count(*) AS n, sum(data_quality_score) AS score_sum,
         count(*) FILTER (WHERE is_active) AS active_n
  FROM final GROUP BY customer_id
), obs AS (
  SELECT coalesce(sum(n), 0)::BIGINT AS total_rows,
         coalesce(sum(CASE WHEN customer_id IS NULL THEN n END), 0)::BIGINT AS null_key_rows,
         (sum(score_sum) / sum(n))::DOUBLE AS mean_score,
         count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
         coalesce(sum(active_n), 0)::BIGINT AS active_rows,
         CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE 100.0 * sum(active_n) / sum(n) END::DOUBLE AS active_pct
  FROM per_key
)
SELECT 'min_rows' AS "check", total_rows::DOUBLE AS observed, 100.0::DOUBLE AS threshold,
       coalesce(total_rows >= 100, false) AS passed FROM obs
UNION ALL SELECT 'key_not_null', null_key_rows::DOUBLE, 0.0::DOUBLE, coalesce(null_key_rows = 0, false) FROM obs
UNION ALL SELECT 'mean_score', mean_score, 0.5::DOUBLE, coalesce(mean_score >= 0.5, false) FROM obs
UNION ALL SELECT 'unique_key', repeated_keys::DOUBLE, 0.0::DOUBLE, coalesce(repeated_keys = 0, false) FROM obs
UNION ALL SELECT 'active_share', active_pct, 50.0::DOUBLE, coalesce(active_pct >= 50, false) FROM obs
