-- registry summary (DuckDB), over the source tables as views.
WITH versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY seq) AS INTEGER) AS version,
         CASE WHEN environment = 'prod' THEN 'Production' ELSE 'Staging' END AS target_stage
  FROM model_registrations
), stages AS (
  SELECT *, CASE WHEN version < max(version) OVER (PARTITION BY model_name, target_stage) THEN 'Archived'
                 ELSE target_stage END AS current_stage
  FROM versions
)
SELECT model_name, count(*) AS version_count, max(version) AS latest_version,
       arg_max(target_stage, version) AS latest_stage, arg_max(accuracy, version) AS latest_accuracy,
       arg_max(run_id, version) AS latest_run_id,
       arg_max(registered_at, version) AT TIME ZONE 'UTC' AS latest_registered_at
FROM versions GROUP BY model_name
