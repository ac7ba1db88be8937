-- champion aliases (DuckDB), over the source tables as views.
WITH versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY seq) AS INTEGER) AS version,
         CASE WHEN environment = 'prod' THEN 'Production' ELSE 'Staging' END AS target_stage
  FROM model_registrations
), stages AS (
  SELECT *, CASE WHEN version < max(version) OVER (PARTITION BY model_name, target_stage) THEN 'Archived'
                 ELSE target_stage END AS current_stage
  FROM versions
)
SELECT model_name, environment || '_champion' AS alias, max(version) AS version,
       arg_max(run_id, version) AS run_id, arg_max(accuracy, version) AS accuracy
FROM versions GROUP BY model_name, environment
