-- best passed run per experiment (DuckDB), over the source tables as views.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at DESC, eval_accuracy DESC,
             eval_auc DESC NULLS LAST, evaluation_status DESC NULLS LAST, environment DESC NULLS LAST,
             eval_precision DESC NULLS LAST, eval_f1_score DESC NULLS LAST) AS rn
    FROM run_evaluations) WHERE rn = 1
)
SELECT experiment, run_id, test_accuracy, eval_accuracy, started_at AT TIME ZONE 'UTC' AS started_at
FROM (SELECT t.*, l.eval_accuracy,
             row_number() OVER (PARTITION BY t.experiment ORDER BY t.test_accuracy DESC, t.started_at DESC, t.run_id) AS rn
      FROM training_runs t JOIN latest l ON l.run_id = t.run_id
      WHERE l.evaluation_status = 'PASSED' AND t.test_accuracy IS NOT NULL)
WHERE rn = 1
