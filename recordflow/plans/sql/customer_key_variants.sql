-- customer key variants (DuckDB), over the source tables as views.
WITH spellings AS (
  SELECT customer_id, count(*) AS n FROM customer_records WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized_key,
       count(*)::BIGINT AS variants, sum(n)::BIGINT AS row_count
FROM spellings
GROUP BY 1
HAVING count(*) >= 2
