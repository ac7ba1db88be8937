-- quality by batch (DuckDB), over the source tables as views.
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
  SELECT customer_id, customer_name, email, phone, amount, created_at, batch_id, ingested_at, count(*) AS copies
  FROM customer_records GROUP BY ALL
), batch_rows AS (
  SELECT batch_id, sum(copies) AS distinct_weighted, count(*) AS distinct_rows FROM copies GROUP BY batch_id
)
SELECT s.batch_id, count(*)::BIGINT AS "rows",
       count(DISTINCT s.customer_id)::BIGINT AS distinct_customers,
       count(*) FILTER (WHERE s.customer_id IS NULL)::BIGINT AS null_key_rows,
       (count(*) - any_value(b.distinct_rows))::BIGINT AS repeated_rows,
       avg(s.data_quality_score) AS mean_score
FROM scored s JOIN batch_rows b USING (batch_id)
GROUP BY s.batch_id
