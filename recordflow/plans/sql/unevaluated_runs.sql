-- unevaluated runs (DuckDB), over the source tables as views.
SELECT run_id, experiment, parent_run_id, trial, test_accuracy, started_at AT TIME ZONE 'UTC' AS started_at
FROM training_runs t
WHERE run_status = 'FINISHED' AND NOT EXISTS (SELECT 1 FROM run_evaluations e WHERE e.run_id = t.run_id)
