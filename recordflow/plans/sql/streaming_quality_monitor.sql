-- streaming quality monitor (DuckDB): arrivals per UTC hour by row score and missing key.
WITH cleaned AS (
  SELECT customer_id,
         coalesce(trim(upper(replace(replace(customer_name, 'ß', 'SS'), 'ﬁ', 'FI')), ' '), 'UNKNOWN') AS customer_name,
         trim(email, ' ') AS email,
         ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM customer_records
), scored AS (
  SELECT *,
         CAST((CASE WHEN customer_name <> 'UNKNOWN' THEN 1 ELSE 0 END)
            + (CASE WHEN email IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / 2 AS score
  FROM cleaned
)
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS "rows",
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE score = 0.0) AS score_0_rows,
       count(*) FILTER (WHERE score = 0.5) AS score_half_rows,
       count(*) FILTER (WHERE score = 1.0) AS score_1_rows
FROM scored
GROUP BY 1
