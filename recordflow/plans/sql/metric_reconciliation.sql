-- metric reconciliation (DuckDB), over the source tables as views.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at DESC, eval_accuracy DESC,
             eval_auc DESC NULLS LAST, evaluation_status DESC NULLS LAST, environment DESC NULLS LAST,
             eval_precision DESC NULLS LAST, eval_f1_score DESC NULLS LAST) AS rn
    FROM run_evaluations) WHERE rn = 1
), r AS (
  SELECT run_id, CASE WHEN count(label) > 0
                      THEN count(*) FILTER (WHERE label IS NOT NULL AND label = prediction) / count(label) END::DOUBLE AS recomputed_accuracy
  FROM test_predictions GROUP BY run_id
)
SELECT r.run_id, r.recomputed_accuracy, t.test_accuracy AS logged_test_accuracy, l.eval_accuracy AS latest_eval_accuracy,
       CASE WHEN r.recomputed_accuracy IS NULL OR (t.test_accuracy IS NULL AND l.eval_accuracy IS NULL) THEN NULL
            ELSE (t.test_accuracy IS NULL OR abs(t.test_accuracy - r.recomputed_accuracy) <= 1e-6)
             AND (l.eval_accuracy IS NULL OR abs(l.eval_accuracy - r.recomputed_accuracy) <= 1e-6) END AS matches
FROM r LEFT JOIN training_runs t ON t.run_id = r.run_id LEFT JOIN latest l ON l.run_id = r.run_id
