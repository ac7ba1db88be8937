-- hash split assignment (DuckDB), over the source tables as views.
WITH RECURSIVE keys_in AS (SELECT DISTINCT customer_id FROM customer_records), ids AS (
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
)
SELECT customer_id, CAST(abs(coalesce(x.h, 42)) % 100 AS INTEGER) AS bucket,
       (abs(coalesce(x.h, 42)) % 100) / 100.0::DOUBLE AS split_value,
       CASE WHEN (abs(coalesce(x.h, 42)) % 100) / 100.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM keys_in LEFT JOIN hashes x ON x.k = keys_in.customer_id
