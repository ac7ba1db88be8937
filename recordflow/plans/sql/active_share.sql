-- active share (DuckDB), over the source tables as views.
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
)
SELECT count(*) AS total_rows, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_active) / count(*) END::DOUBLE AS active_pct
FROM final
