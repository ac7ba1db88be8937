-- experiment summary (DuckDB), over the source tables as views.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY evaluated_at DESC, eval_accuracy DESC,
             eval_auc DESC NULLS LAST, evaluation_status DESC NULLS LAST, environment DESC NULLS LAST,
             eval_precision DESC NULLS LAST, eval_f1_score DESC NULLS LAST) AS rn
    FROM run_evaluations) WHERE rn = 1
), counts AS (SELECT run_id, count(*) AS n FROM run_evaluations GROUP BY run_id)
SELECT t.experiment, count(*) AS runs, count(DISTINCT t.parent_run_id) AS sessions,
       count(*) FILTER (WHERE t.run_status = 'FINISHED')::BIGINT AS finished_runs,
       avg(t.test_accuracy) AS mean_test_accuracy, max(t.test_accuracy) AS max_test_accuracy,
       count(*) FILTER (WHERE c.n > 0)::BIGINT AS evaluated_runs, count(*) FILTER (WHERE l.evaluation_status = 'PASSED')::BIGINT AS passed_runs
FROM training_runs t LEFT JOIN counts c ON c.run_id = t.run_id LEFT JOIN latest l ON l.run_id = t.run_id
GROUP BY t.experiment
