-- registrations by week (DuckDB), over the source tables as views.
SELECT model_name, CAST(date_trunc('week', registered_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS registrations, count(*) FILTER (WHERE environment = 'prod')::BIGINT AS prod_registrations,
       avg(accuracy) AS mean_accuracy, max(accuracy) AS max_accuracy
FROM model_registrations GROUP BY ALL
