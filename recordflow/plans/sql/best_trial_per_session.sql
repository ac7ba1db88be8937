-- best trial per session (DuckDB), over the source tables as views.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY test_accuracy DESC, trial, run_id) AS rn,
         count(*) OVER (PARTITION BY parent_run_id) AS trials
  FROM training_runs
)
SELECT parent_run_id, run_id, trial, experiment, test_accuracy, trials
FROM ranked WHERE rn = 1 AND test_accuracy IS NOT NULL
