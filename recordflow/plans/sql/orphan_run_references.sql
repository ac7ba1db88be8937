-- orphan run references (DuckDB), over the source tables as views.
SELECT 'run_evaluations' AS source_table, run_id, count(*) AS "rows" FROM run_evaluations
WHERE run_id NOT IN (SELECT run_id FROM training_runs) GROUP BY run_id
UNION ALL
SELECT 'model_registrations', run_id, count(*) FROM model_registrations
WHERE run_id NOT IN (SELECT run_id FROM training_runs) GROUP BY run_id
UNION ALL
SELECT 'test_predictions', run_id, count(*) FROM test_predictions
WHERE run_id NOT IN (SELECT run_id FROM training_runs) GROUP BY run_id
