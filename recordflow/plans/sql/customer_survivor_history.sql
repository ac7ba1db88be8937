-- customer survivor history (DuckDB): a day's best record survives when no earlier day has a better one.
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
), daily AS (
  SELECT *, CAST(ingested_at AS DATE) AS merged_on,
         {'score': data_quality_score, 'dated': created_at IS NOT NULL, 'created': coalesce(created_at, ''),
          'arrived': ingested_at} AS rank
  FROM scored
  QUALIFY row_number() OVER (PARTITION BY customer_id, merged_on ORDER BY rank DESC, batch_id) = 1
), survivors AS (
  SELECT * FROM daily d
  WHERE NOT EXISTS (SELECT 1 FROM daily e WHERE e.customer_id IS NOT DISTINCT FROM d.customer_id
                    AND e.merged_on < d.merged_on AND e.rank >= d.rank)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS survivor_no, merged_on,
       lead(merged_on) OVER w AS replaced_on, data_quality_score, created_at, ingested_at, batch_id
FROM survivors
WINDOW w AS (PARTITION BY customer_id ORDER BY merged_on)
