-- streaming registry stages (DuckDB): once drained, the batch stages of every version.
WITH versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY seq) AS INTEGER) AS version,
         CASE WHEN environment = 'prod' THEN 'Production' ELSE 'Staging' END AS target_stage
  FROM model_registrations
), stages AS (
  SELECT *, CASE WHEN version < max(version) OVER (PARTITION BY model_name, target_stage) THEN 'Archived'
                 ELSE target_stage END AS current_stage
  FROM versions
)
SELECT model_name, version, environment, target_stage, current_stage FROM stages
