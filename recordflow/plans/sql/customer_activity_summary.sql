-- customer activity summary (DuckDB), over the source tables as views.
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
), copies AS (
  SELECT customer_id, customer_name, email, phone, amount, created_at, batch_id, ingested_at, count(*) AS c
  FROM customer_records GROUP BY ALL
), versions AS (
  SELECT customer_id, sum(c)::BIGINT AS raw_rows, count(*)::BIGINT AS distinct_versions FROM copies GROUP BY customer_id
), spans AS (
  SELECT customer_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         max(data_quality_score) AS best_score
  FROM scored GROUP BY customer_id
)
SELECT v.customer_id, v.raw_rows, v.distinct_versions, s.first_ingested_at, s.last_ingested_at, s.best_score
FROM versions v JOIN spans s ON v.customer_id IS NOT DISTINCT FROM s.customer_id
