-- late arrival report (DuckDB), over the source tables as views.
WITH parsed AS (
  SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?$')
              THEN try_strptime(
                     substr(created_at, 1, 10) || ' ' ||
                     CASE WHEN length(created_at) > 10 THEN substr(created_at, 12, 8) ELSE '00:00:00' END,
                     '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CASE WHEN regexp_matches(created_at, '\.\d')
                                          THEN rpad(regexp_extract(created_at, '\.(\d{1,6})', 1), 6, '0')::BIGINT
                                          ELSE 0 END)
         END AS created
  FROM customer_records
)
SELECT CAST(ingested_at AS DATE) AS arrival_day, count(*) AS "rows", count(created) AS readable_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created) >= 86400000000)::BIGINT AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(created)) / 3600000000.0)::DOUBLE AS max_lag_hours
FROM parsed
GROUP BY 1
