-- training activity by week (DuckDB): runs per experiment and UTC Monday-week of their start.
SELECT experiment, CAST(date_trunc('week', started_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS runs, count(DISTINCT parent_run_id) AS sessions,
       count(*) FILTER (WHERE run_status = 'FINISHED') AS finished_runs,
       count(*) FILTER (WHERE run_status = 'FAILED') AS failed_runs,
       count(*) FILTER (WHERE run_status = 'RUNNING') AS running_runs,
       max(test_accuracy) AS max_test_accuracy
FROM training_runs
GROUP BY ALL
