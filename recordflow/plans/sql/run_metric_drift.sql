-- run metric drift (DuckDB): each week of an experiment joined with the week seven days earlier.
WITH weekly AS (
  SELECT experiment, CAST(date_trunc('week', started_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         count(*) AS runs, avg(test_accuracy) AS mean_accuracy, max(test_accuracy) AS best_accuracy
  FROM training_runs
  WHERE run_status = 'FINISHED' AND test_accuracy IS NOT NULL AND NOT isnan(test_accuracy)
  GROUP BY ALL
)
SELECT w.*, round(w.mean_accuracy - p.mean_accuracy, 9) AS mean_change,
       round(w.best_accuracy - p.best_accuracy, 9) AS best_change
FROM weekly w LEFT JOIN weekly p ON p.experiment = w.experiment AND p.week_start = w.week_start - 7
