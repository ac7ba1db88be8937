-- class distribution by split (DuckDB), over the source tables as views.
WITH RECURSIVE cleaned AS (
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
), keys_in AS (SELECT customer_id FROM final), ids AS (
  SELECT DISTINCT customer_id AS k FROM keys_in WHERE customer_id IS NOT NULL
), words AS (
  SELECT k, strlen(k) AS n, list_concat(
    [ascii(k[4*i+1]) + 256 * ascii(k[4*i+2]) + 65536 * ascii(k[4*i+3])
       + 16777216 * ascii(k[4*i+4]) FOR i IN range(length(k) // 4)],
    [ascii(k[i+1]) FOR i IN range(length(k) // 4 * 4, length(k))]) AS w
  FROM ids
), mix(k, n, w, i, h) AS (
  SELECT k, n, w, 0, 42::HUGEINT FROM words
  UNION ALL
  SELECT k, n, w, i + 1, ((c * 8192 + c // 524288) * 5 + 3864292196) % 4294967296
  FROM (SELECT *, w[i+1]::HUGEINT * 3432918353 % 4294967296 AS a,
               (a * 32768 + a // 131072) * 461845907 % 4294967296 AS b,
               xor(h, b) AS c
        FROM mix WHERE i < len(w))
), fin AS (
  SELECT k, xor(h, n::HUGEINT) AS a,
         xor(a, a // 65536) * 2246822507 % 4294967296 AS b,
         xor(b, b // 8192) * 3266489909 % 4294967296 AS c,
         xor(c, c // 65536) AS u
  FROM mix WHERE i = len(w)
), hashes AS (
  SELECT k, (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)::BIGINT AS h FROM fin
), features AS (
  SELECT f.customer_id, CAST(length(f.customer_name) AS INTEGER) AS customer_name_length,
         CAST(f.email IS NOT NULL AS INTEGER) AS has_email, CAST(f.phone IS NOT NULL AS INTEGER) AS has_phone,
         CAST(abs(coalesce(x.h, 42)) % 1000 AS INTEGER) AS customer_id_hash, f.data_quality_score,
         CAST(f.data_quality_score >= 0.8 AS INTEGER) AS target,
         (abs(coalesce(x.h, 42)) % 100) / 100.0::DOUBLE AS random_value
  FROM final f LEFT JOIN hashes x ON x.k = f.customer_id
), split_features AS (
  SELECT *, CASE WHEN random_value < 0.2 THEN 'test' ELSE 'train' END AS split FROM features
)
SELECT split, target, count(*) AS "rows" FROM split_features GROUP BY split, target
