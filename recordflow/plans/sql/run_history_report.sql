-- run history report (DuckDB), over the source tables as views.
WITH versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY seq) AS INTEGER) AS version,
         CASE WHEN environment = 'prod' THEN 'Production' ELSE 'Staging' END AS target_stage
  FROM model_registrations
), stages AS (
  SELECT *, CASE WHEN version < max(version) OVER (PARTITION BY model_name, target_stage) THEN 'Archived'
                 ELSE target_stage END AS current_stage
  FROM versions
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at DESC, eval_accuracy DESC,
             eval_auc DESC NULLS LAST, evaluation_status DESC NULLS LAST, environment DESC NULLS LAST,
             eval_precision DESC NULLS LAST, eval_f1_score DESC NULLS LAST) AS rn
    FROM run_evaluations) WHERE rn = 1
)
SELECT s.model_name, s.version, s.current_stage, s.run_id, t.experiment, t.trial, t.trees, t.max_depth, t.min_split,
       t.test_accuracy, l.evaluation_status, l.eval_accuracy, t.run_id IS NOT NULL AS run_found
FROM stages s LEFT JOIN training_runs t ON t.run_id = s.run_id LEFT JOIN latest l ON l.run_id = s.run_id
