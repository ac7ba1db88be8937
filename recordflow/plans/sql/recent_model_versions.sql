-- recent model versions (DuckDB), over the source tables as views.
WITH versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY seq) AS INTEGER) AS version,
         CASE WHEN environment = 'prod' THEN 'Production' ELSE 'Staging' END AS target_stage
  FROM model_registrations
), stages AS (
  SELECT *, CASE WHEN version < max(version) OVER (PARTITION BY model_name, target_stage) THEN 'Archived'
                 ELSE target_stage END AS current_stage
  FROM versions
)
SELECT model_name, recency, version, current_stage, registered_at
FROM (SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS INTEGER) AS recency,
             version, current_stage, registered_at AT TIME ZONE 'UTC' AS registered_at FROM stages)
WHERE recency <= 5
