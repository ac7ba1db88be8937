-- grid parameter effects (DuckDB), over the source tables as views.
SELECT experiment, trees, max_depth, min_split, count(*) AS runs, count(test_accuracy) AS scored_runs,
       avg(test_accuracy) AS mean_test_accuracy, max(test_accuracy) AS max_test_accuracy,
       avg(train_accuracy - test_accuracy) AS mean_gap
FROM training_runs GROUP BY ALL
