-- best run per experiment (DuckDB), over the source tables as views.
SELECT experiment, run_id, test_accuracy, started_at AT TIME ZONE 'UTC' AS started_at, trial, parent_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY test_accuracy DESC, started_at DESC, run_id) AS rn
      FROM training_runs WHERE test_accuracy IS NOT NULL)
WHERE rn = 1
