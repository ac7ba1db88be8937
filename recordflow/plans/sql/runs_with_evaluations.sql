-- runs with evaluations (DuckDB), over the source tables as views.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at DESC, eval_accuracy DESC,
             eval_auc DESC NULLS LAST, evaluation_status DESC NULLS LAST, environment DESC NULLS LAST,
             eval_precision DESC NULLS LAST, eval_f1_score DESC NULLS LAST) AS rn
    FROM run_evaluations) WHERE rn = 1
), counts AS (SELECT run_id, count(*) AS n FROM run_evaluations GROUP BY run_id)
SELECT t.run_id, t.experiment, t.trial, t.test_accuracy, l.eval_accuracy, l.eval_auc, l.evaluation_status, l.environment,
       l.evaluated_at AT TIME ZONE 'UTC' AS evaluated_at, coalesce(c.n, 0)::BIGINT AS evaluations
FROM training_runs t LEFT JOIN latest l ON l.run_id = t.run_id LEFT JOIN counts c ON c.run_id = t.run_id
