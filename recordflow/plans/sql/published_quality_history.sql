-- published quality history (DuckDB): the final table is chosen anew for every day, from all records up to its end.
WITH scored AS (
  SELECT customer_id, created_at, ingested_at, batch_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST((CASE WHEN coalesce(trim(upper(replace(replace(customer_name, 'ß', 'SS'), 'ﬁ', 'FI')), ' '), 'UNKNOWN') <> 'UNKNOWN' THEN 1 ELSE 0 END)
            + (CASE WHEN email IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / 2 AS score
  FROM customer_records
), published AS (
  SELECT d.merged_on, s.customer_id, s.score
  FROM (SELECT DISTINCT day AS merged_on FROM scored) d JOIN scored s ON s.day <= d.merged_on
  QUALIFY row_number() OVER (PARTITION BY d.merged_on, s.customer_id
                             ORDER BY score DESC, created_at DESC NULLS LAST, ingested_at DESC, batch_id) = 1
), counted AS (
  SELECT merged_on, count(*) AS customers,
         count(*) FILTER (WHERE score = 0) AS score_0_rows, count(*) FILTER (WHERE score = 0.5) AS score_half_rows,
         count(*) FILTER (WHERE score = 1) AS score_1_rows, avg(score) AS mean_score,
         100.0::DOUBLE * count(*) FILTER (WHERE score >= 0.5) / count(*) AS active_pct,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_keys
  FROM published GROUP BY merged_on
)
SELECT merged_on, customers, customers - coalesce(lag(customers) OVER (ORDER BY merged_on), 0) AS new_customers,
       score_0_rows, score_half_rows, score_1_rows, mean_score, active_pct,
       concat_ws(',', CASE WHEN customers < 100 THEN 'min_rows' END, CASE WHEN null_keys > 0 THEN 'key_not_null' END,
                 CASE WHEN mean_score < 0.5 THEN 'mean_score' END, CASE WHEN active_pct < 50 THEN 'active_share' END) AS failed_checks
FROM counted
