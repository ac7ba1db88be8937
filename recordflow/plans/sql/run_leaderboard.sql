-- run leaderboard (DuckDB), over the source tables as views.
SELECT experiment, position, run_id, test_accuracy, trees, max_depth, min_split, started_at
FROM (SELECT experiment,
             CAST(row_number() OVER (PARTITION BY experiment ORDER BY test_accuracy DESC, started_at DESC, run_id) AS INTEGER) AS position,
             run_id, test_accuracy, trees, max_depth, min_split, started_at AT TIME ZONE 'UTC' AS started_at
      FROM training_runs WHERE test_accuracy IS NOT NULL)
WHERE position <= 3
