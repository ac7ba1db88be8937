-- duplicate customer keys (DuckDB), over the source tables as views.
WITH copies AS (
  SELECT customer_id, customer_name, email, phone, amount, created_at, batch_id, ingested_at,
         count(*) AS copies
  FROM customer_records
  GROUP BY ALL
)
SELECT customer_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM copies GROUP BY customer_id HAVING sum(copies) >= 2
