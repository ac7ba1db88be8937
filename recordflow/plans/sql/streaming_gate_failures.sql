-- streaming gate failures (DuckDB): one alert per evaluation that did not pass the 0.75 gate.
SELECT run_id, evaluated_at AT TIME ZONE 'UTC' AS evaluated_at, eval_accuracy, evaluation_status, environment,
       CASE WHEN evaluation_status IS NULL THEN 'status_missing'
            WHEN eval_accuracy < 0.75 THEN 'failed_gate'
            ELSE 'status_not_passed' END AS reason
FROM run_evaluations
WHERE evaluation_status IS NULL OR evaluation_status <> 'PASSED' OR eval_accuracy < 0.75
