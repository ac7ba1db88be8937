-- reevaluation drift (DuckDB): first versus latest evaluation of runs evaluated more than once.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at, eval_accuracy) AS first_rank,
         row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at DESC, eval_accuracy DESC) AS last_rank,
         count(*) OVER (PARTITION BY run_id) AS evaluations
  FROM run_evaluations
), f AS (SELECT * FROM ranked WHERE first_rank = 1), l AS (SELECT * FROM ranked WHERE last_rank = 1)
SELECT f.run_id, f.evaluations,
       f.evaluated_at AT TIME ZONE 'UTC' AS first_evaluated_at, l.evaluated_at AT TIME ZONE 'UTC' AS latest_evaluated_at,
       f.eval_accuracy AS first_accuracy, l.eval_accuracy AS latest_accuracy,
       l.eval_accuracy - f.eval_accuracy AS accuracy_change,
       f.evaluation_status IS DISTINCT FROM l.evaluation_status AS status_changed
FROM f JOIN l ON f.run_id = l.run_id
WHERE f.evaluations >= 2
